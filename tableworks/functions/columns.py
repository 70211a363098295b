"""Scalar column helpers that clean and derive values from raw feeds.

Each helper returns a ``Column`` built only from Spark's native expressions, so
it runs inside whole-stage code generation.  Helpers are null-safe and never
throw under ANSI mode: a malformed value gives null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_fields(*parts: ColumnOrName | object) -> Column:
    """Concatenate parts into one string; null if any part is null.

    Plain strings name columns; wrap literal text in ``F.lit``, as in
    ``concat_fields("lname", F.lit(", "), "fname")``.
    """
    return F.concat(*[p if isinstance(p, Column) else F.col(p) for p in parts])


def split_item(c: ColumnOrName, pattern: str, index: int) -> Column:
    """The 0-based ``index``-th piece of a regex split; null if there is none."""
    return F.get(F.split(_col(c), pattern), index)


def last_token(c: ColumnOrName, pattern: str) -> Column:
    """The last piece of a regex split."""
    return F.try_element_at(F.split(_col(c), pattern), F.lit(-1))


def array_item(c: ColumnOrName, index: int) -> Column:
    """The 0-based array element; null when missing or when the array is null."""
    return F.get(_col(c), index)


def prefix(c: ColumnOrName, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(_col(c), 1, n)


def like_any(c: ColumnOrName, patterns: Iterable[str]) -> Column:
    """True when the value matches any of the SQL ``LIKE`` patterns, ignoring case."""
    col = _col(c)
    out = None
    for p in patterns:
        test = col.ilike(p)
        out = test if out is None else (out | test)
    if out is None:
        raise ValueError("like_any needs at least one pattern")
    return out


def parse_decimal_comma(c: ColumnOrName, dtype: str = "double") -> Column:
    """Read a number written with a decimal comma (``12345,67``).

    Every ``,`` becomes ``.`` before the cast, so text with a thousands
    separator such as ``1,234.5`` is not a number and gives null.
    """
    return F.regexp_replace(_col(c), ",", ".").try_cast(dtype)


def fill_null(c: ColumnOrName, value: object = 0) -> Column:
    """Replace null by a default value."""
    return F.coalesce(_col(c), F.lit(value))


def midpoint(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """``(lo + hi) / 2`` for numbers that may be held as text; null if either is not a number."""
    return (_col(lo).try_cast("double") + _col(hi).try_cast("double")) / F.lit(2.0)


def integer_div(c: ColumnOrName, base: int) -> Column:
    """Integer quotient truncated toward zero, as SQL ``div``."""
    col = _col(c)
    q = col / F.lit(base)
    return F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q)).cast("int")


def split_code(c: ColumnOrName, base: int = 1000) -> Column:
    """Split a numeric code into ``quotient`` and ``remainder`` (37183 gives 37 and 183)."""
    col = _col(c)
    return F.struct(
        integer_div(col, base).alias("quotient"), (col % F.lit(base)).cast("int").alias("remainder")
    )


def scaled_change(
    new: ColumnOrName, old: ColumnOrName, scale: float = 1, rounded: bool = False
) -> Column:
    """``new - old``, optionally scaled and rounded with halves away from zero."""
    diff = _col(new) - _col(old)
    if scale != 1:
        diff = diff * F.lit(float(scale))
    return F.round(diff) if rounded else diff


def ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1) -> Column:
    """``num / den * scale`` in double; null on a zero or null divisor."""
    out = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return out * F.lit(float(scale)) if scale != 1 else out


def truncated_rate(num: ColumnOrName, den: ColumnOrName, per: float) -> Column:
    """A rate per ``per`` units truncated (not rounded) to two decimals.

    Computed as ``trunc(num / den * (per * 100)) / 100`` in double, in that
    order, so 2 offices for 3,000,000 people per million give 0.66.
    """
    scaled = F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(
        float(per) * 100.0
    )
    return scaled.try_cast("bigint") / F.lit(100.0)


def floor_to_long(c: ColumnOrName) -> Column:
    """Floor as a 64-bit integer."""
    return F.floor(_col(c)).cast("bigint")


def date_from_parts(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """A date from numeric parts; null for impossible dates such as 30 February."""
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        _col(year), _col(month), _col(day), zero, zero, zero
    ).cast("date")


# A short date: month and day of one or two digits, then a year of any width.
_SHORT_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]+)\z"


def parse_short_date(c: ColumnOrName, century_start: int = 1950) -> Column:
    """Parse ``M/d/y`` text into a date.

    A year of exactly two digits falls in the 100-year window starting at
    ``century_start`` (by default 50-99 mean 19yy and 00-49 mean 20yy); a year
    of any other width is taken literally (``7/1/4`` is year 4).  Impossible
    days, junk and null give null.
    """
    col = _col(c)
    month = F.regexp_extract(col, _SHORT_DATE, 1)
    day = F.regexp_extract(col, _SHORT_DATE, 2)
    year_text = F.regexp_extract(col, _SHORT_DATE, 3)
    year_num = year_text.try_cast("int")
    start = F.lit(century_start)
    year = F.when(
        F.length(year_text) == 2, start + F.pmod(year_num - start, F.lit(100))
    ).otherwise(year_num)
    parsed = date_from_parts(year, month.try_cast("int"), day.try_cast("int"))
    return F.when(col.rlike(_SHORT_DATE), parsed)


def parse_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a zone-free wall-clock timestamp."""
    return _col(c).try_cast("timestamp_ntz")


def seconds_of_day(ts: ColumnOrName) -> Column:
    """Whole seconds since midnight."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def shorten(c: ColumnOrName, width: int = 20) -> Column:
    """Cut text longer than ``width`` characters to ``width - 3`` characters and ``...``."""
    col = _col(c)
    keep = max(width - 3, 0)
    return F.when(
        F.length(col) > width, F.concat(F.substring(col, 1, keep), F.lit("..."))
    ).otherwise(col)


def epoch_to_wallclock(seconds: ColumnOrName) -> Column:
    """Epoch seconds as a zone-free UTC wall-clock timestamp, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", _col(seconds), epoch)


def unit_hash(key: ColumnOrName, seed: int) -> Column:
    """A reproducible number in [0, 1) from a key and a seed.

    The first eight hex digits of the MD5 of ``'<seed>:<key>'`` read as an
    unsigned number and divided by 2^32.  It does not depend on partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))
