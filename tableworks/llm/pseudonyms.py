"""Personal numbers, dates, addresses and credentials replaced by pseudonyms of the same format.

Every value found is checked (card and bank account numbers by their check
digits, dates by the calendar, network addresses by their range) and then moved by a keyed
permutation of all values of its format.  The permutation is a Feistel
network: each round changes one half of the value by a keyed digest of the
other.  Equal values therefore get equal pseudonyms in all documents,
different values different ones, and no table of pseudonyms is kept.  All of
it is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.sources.files import read_table

ROUNDS = 8
KEY_SETTING = "spark.tableworks.pseudonymKey"

# Formats in the order in which they are tried at a place in the text.
EMAIL = r"[\p{L}0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
PHONE = r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
# Ways to write a date; of two that fit, the first counts.
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATES = {
    "yyyy-MM-dd": "[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "yyyy/MM/dd": "[12][0-9]{3}/[0-9]{2}/[0-9]{2}(?![0-9/])",
    "dd.MM.yyyy": r"[0-9]{2}\.[0-9]{2}\.[12][0-9]{3}(?![0-9]|\.[0-9])",
    "d.M.yyyy": r"[0-9]{1,2}\.[0-9]{1,2}\.[12][0-9]{3}(?![0-9]|\.[0-9])",
    "MM/dd/yyyy": "(?:0[1-9]|1[0-2])/[0-9]{2}/[12][0-9]{3}(?![0-9/])",
    "dd/MM/yyyy": "[0-9]{2}/[0-9]{2}/[12][0-9]{3}(?![0-9/])",
    "M/d/yyyy": "[0-9]{1,2}/[0-9]{1,2}/[12][0-9]{3}(?![0-9/])",
    "d MMMM yyyy": f"[0-9]{{1,2}} {_MONTH} [12][0-9]{{3}}(?![0-9])",
    "MMMM d, yyyy": f"{_MONTH} [0-9]{{1,2}}, [12][0-9]{{3}}(?![0-9])",
}
DATE = f"(?:{'|'.join(DATES.values())})"
# Country codes of phone numbers have one, two or three digits.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{1,3})"
CARD = r"[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
# Social security numbers, without those that are never given out.
SECURITY = r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
# International bank account numbers: how many characters follow the check digits in each country.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV", 18: "BG BH CR DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG", 21: "LY PT ST", 22: "IS TR", 23: "BI DJ FR GR IT MC MR SM",
    24: "AL AZ BY CY DO GT HN HU LB NI PL SV", 25: "BR EG PS QA UA", 26: "JO KW MU YE", 27: "MT SC", 28: "LC", 29: "RU",
}
ACCOUNT = rf"(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(f'(?:{c.replace(" ", "|")})[0-9]{{2}}(?:[ -]?[A-Z0-9]){{{n}}}' for n, c in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])"
# Phone numbers without a country code: three, three and four digits, or a leading 0 and 8 to 14 more digits that
# are no date, no postal code and no book number.
TEN_DIGITS = r"(?:1[ .-])?(?:\([1-9][0-9]{2}\)[ .-]?|[1-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
TRUNK = r"(?<!(?i:isbn)(?:-10)?:?\s?)(?![0-9]{2}(?<dot>[.-])[0-9]{2}\k<dot>[0-9]{4}|[0-9]{5}-[0-9]{4}(?![0-9]))\(?00?[1-9](?:[ ./()-]{0,3}[0-9]){7,13}(?![0-9])"
# A name such as api_key or token to which a value is assigned.
NAME = r"""(?i:token|secret|password|passwd|(?:api|access|private|secret).?key)\\?["']?\s*+(?:=>|:=|[=:])\s*+"""
# The value runs up to its closing quote.  Without quotes, words and names in code look the same, so it needs a digit
# or sign, or has to end a line right after the equals sign.
QUOTED = r"""(?<quote>\\?["'])(?!\S{0,7}?(?<!\\)\k<quote>)\S{8,}?(?=(?<!\\)\k<quote>)"""
_BARE = r"""[^\s"'`,;&<>(){}\[\]\\]"""
BARE = rf"(?!\$[A-Za-z_])(?:(?={_BARE}*[0-9!@#$%^*~])|(?<==)(?={_BARE}*\s*?(?:\n|$))){_BARE}{{8,}}+(?![(\[])"
CREDENTIAL = rf"{NAME}(?:{QUOTED}|{BARE})"
ANY = rf"(?:{CREDENTIAL}|(?<![\p{{L}}0-9._%+-])(?:{EMAIL}|{ADDRESS}|{PHONE}|{DATE}|{SECURITY}|{ACCOUNT}|{TEN_DIGITS}|{TRUNK}|{CARD}))"
SEARCHED = rf"[0-9@]|{NAME}"

# Dates move within their own span of 400 years, which always has 189 * 773 days.
_SPAN = (189, 773)
_FIRST_DAY = "0000-01-01"


def _digest(key: str, round_: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("\u0001", F.lit(key), round_.cast("string"), half.cast("string")), 256)


def _number(digest: Column, at: Column | int, digits: int) -> Column:
    place = at if isinstance(at, Column) else F.lit(at)
    return F.conv(F.substr(digest, place, F.lit(digits)), 16, 10).cast("long")


def permute_number(value: Column, low: int, high: int, key: str) -> Column:
    """Move a number from 0 up to ``low * high`` to another in that range, one to one."""
    start = F.struct((value % low).cast("long").alias("x"), F.floor(value / low).cast("long").alias("y"))

    def turn(half: Column, k: Column) -> Column:
        x = F.pmod(half["x"] + _number(_digest(key, k, half["y"]), 1, 12), F.lit(low))
        return F.struct(x.alias("x"), half["y"].alias("y"))

    def back(half: Column, k: Column) -> Column:
        return F.struct(half["x"].alias("x"), F.pmod(half["y"] + _number(_digest(key, -k, half["x"]), 1, 12), F.lit(high)).alias("y"))

    # Odd rounds change one part, even rounds the other.
    step = lambda half, k: F.when(k % 2 == 1, turn(half, k)).otherwise(back(half, k))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda half: half["x"] + half["y"] * low)


def permute_characters(value: Column, key: str, letters: int = 26) -> Column:
    """Move each digit to a digit and each of the first ``letters`` letters to one of its case; all other characters stay."""
    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))

    def shifted(text: Column, digest: Column) -> Column:
        def move(c: Column, i: Column, own: Column) -> Column:
            by = _number(own, (i % 16) * 4 + 1, 4)
            within = lambda first, n: F.char(F.lit(ord(first)) + (F.ascii(c) - ord(first) + by) % n)
            lower, upper = c.between("a", chr(96 + letters)), c.between("A", chr(64 + letters))
            return F.when(c.between("0", "9"), within("0", 10)).when(lower, within("a", letters)).when(upper, within("A", letters)).otherwise(c)

        # Bound to a variable, the digest is made once and not for each character.
        return F.transform(F.array(digest), lambda own: F.array_join(F.transform(F.split(text, ""), lambda c, i: move(c, i, own)), ""))[0]

    step = lambda half, k: F.struct(half["b"].alias("a"), shifted(half["a"], _digest(key, k, half["b"])).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda half: F.concat(half["a"], half["b"]))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of a number that still lacks its check digit."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    return F.aggregate(F.filter(values, lambda v: v.isNotNull()), F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v))


def _bare(value: Column) -> Column:
    """Letters and digits alone, so that all spellings of a number are one value."""
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _refilled(value: Column, new: Column) -> Column:
    """``value`` with its letters and digits replaced by those of ``new``, one after another."""

    def fill(new: Column) -> Column:
        place = lambda i: F.length(_bare(F.substr(value, F.lit(1), i + 1)))
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substr(new, place(i), F.lit(1))).otherwise(c)), "")

    return F.transform(F.array(new), fill)[0]


def _card(value: Column, key: str) -> Column:
    check = lambda body: F.pmod(-_check_sum(body), F.lit(10)).cast("string")
    body = F.substr(_bare(value), F.lit(1), F.length(_bare(value)) - 1)
    moved = F.transform(F.array(permute_characters(body, key)), lambda b: F.concat(b, check(b)))[0]
    return F.when(check(body) == F.right(value, F.lit(1)), _refilled(value, moved))


def _account(value: Column, key: str) -> Column:
    def check(country: Column, body: Column) -> Column:
        # Letters count as two digits from 10 up, and the country code goes last.
        signs = F.filter(F.split(F.concat(body, country, F.lit("00")), ""), lambda c: c.rlike("[A-Z0-9]"))
        add = lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
        return F.lpad((98 - F.aggregate(signs, F.lit(0), add)).cast("string"), 2, "0")

    country, body = F.left(value, F.lit(2)), F.substr(_bare(value), F.lit(5))
    moved = F.transform(F.array(permute_characters(body, key)), lambda b: F.concat(country, check(country, b), b))[0]
    return F.when(check(country, body) == F.substr(value, F.lit(3), F.lit(2)), _refilled(value, moved))


def _ten_digits(value: Column, key: str) -> Column:
    head, tail = F.substr(value, F.lit(1), F.length(value) - 8), F.right(value, F.lit(8))
    area = F.regexp_extract(head, "([0-9]{3})[^0-9]*$", 1).cast("long")
    # 900 areas, as none begins with 0.
    number = (area - 100) * 10_000_000 + F.left(tail, F.lit(3)).cast("long") * 10_000 + F.right(tail, F.lit(4)).cast("long")

    def written(n: Column) -> Column:
        area = (F.floor(n / 10_000_000) + 100).cast("string")
        own = F.regexp_replace(head, F.lit("[0-9]{3}(?=[^0-9]*$)"), area)
        return F.concat(own, F.format_string("%03d", F.floor(n / 10_000) % 1000), F.substr(tail, F.lit(4), F.lit(1)), F.format_string("%04d", n % 10_000))

    return F.transform(F.array(permute_number(number, 90_000, 100_000, key)), written)[0]


def _date(value: Column, key: str) -> Column:
    low, high = _SPAN
    start = F.lit(_FIRST_DAY).cast("date")
    iso, *others = DATES
    fits = {pattern: value.rlike(f"^{DATES[pattern]}$") for pattern in others}
    date = F.coalesce(value.try_cast("date"), *(F.when(fit, F.try_to_date(value, pattern)) for pattern, fit in fits.items()))
    day = F.datediff(date, start)
    within = F.pmod(day, F.lit(low * high))
    moved = F.date_add(start, (day - within + permute_number(within, low, high, key)).cast("int"))

    def written(new: Column) -> Column:
        return F.coalesce(*(F.when(fit & F.try_to_date(value, pattern).isNotNull(), F.date_format(new, pattern)) for pattern, fit in fits.items()), new.cast("string"))

    return F.transform(F.array(moved), written)[0]


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    whole = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    moved = F.transform(F.array(permute_number(whole, 65536, 65536, key)), lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]))[0]
    return F.when(F.forall(parts, lambda p: p < 256), moved)


def _security(value: Column, key: str) -> Column:
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(k)).cast("long") for k in (1, 2, 3))
    # 898 areas, 99 groups and 9999 serial numbers, each counted from 0.
    number = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        place = F.floor(n / (99 * 9999))
        return F.format_string("%03d-%02d-%04d", place + 1 + (place >= 665).cast("long"), F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    return F.transform(F.array(permute_number(number, 898 * 99, 9999, key)), written)[0]


def _credential(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, rf"""^{NAME}(?:\\?["'])?""", 0)
    own = F.substr(value, F.length(name) + 1)
    moved = F.when(own.rlike("^[0-9A-Fa-f]+$"), permute_characters(own, key, letters=6)).otherwise(permute_characters(own, key))
    return F.concat(name, moved)


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one value as ``ANY`` finds it; null if the value isn't valid in its format."""
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    prefix = F.regexp_extract(value, COUNTRY_CODE, 0)
    trunk = F.regexp_extract(value, r"^\(?0", 0)

    def after(head: Column) -> Column:
        rest = F.substr(value, F.length(head) + 1)
        return F.concat(head, _refilled(rest, permute_characters(_bare(rest), key)))

    return (
        F.when(value.rlike(f"^{NAME}"), _credential(value, key))
        .when(value.contains("@"), F.concat(permute_characters(local, key), F.lit("@"), domain))
        .when(value.startswith("+"), after(prefix))
        .when(value.rlike(rf"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(rf"^{DATE}$"), _date(value, key))
        .when(value.rlike(rf"^{SECURITY}$"), _security(value, key))
        .when(value.rlike(rf"^{ACCOUNT}$"), _account(value, key))
        .when(value.rlike(rf"^{TEN_DIGITS}$"), _ten_digits(value, key))
        .when(value.rlike(rf"^{TRUNK}$"), after(trunk))
        .otherwise(_card(value, key))
    )


def with_pseudonyms(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in place of the personal values of its texts.

    These are valid e-mail and network addresses, phone, card, bank account and
    social security numbers, dates, and credentials of 8 characters or more
    that are assigned to a name such as ``token``.  A credential in hexadecimal
    digits stays so.  Quoted values with blanks are taken for prose, and so are
    most unquoted ones of letters alone.

    What isn't valid stays as it is, as do null texts.  ``count_column`` names a
    column that gets the number of values replaced.  An e-mail address keeps
    its domain, a phone number its country code or leading 0, an account number its country, and card
    and account numbers have right check digits.  Rows and other columns stay as they were.

    Blanks, hyphens and the like don't tell numbers apart, nor do the ways to
    write a date (see ``DATES``), so all spellings of a value stay linked.  A
    phone number with its country code and the same one without are two values.

    Whoever has ``key`` can undo the pseudonyms, so it must not be empty.  It is
    part of the query plan: keep plans and event logs as safe as the key.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    text = F.col(f"`{text_column}`")
    found, new = "__found", "__new"
    # Texts without a digit, @ or assignment hold no such value.
    values = F.when(text.rlike(SEARCHED), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.when(text.isNotNull(), F.array().cast("array<string>")))
    marked = docs.withColumn(found, values).withColumn(new, F.transform(found, lambda v: pseudonym(v, key)))
    # split gives the text between the values, one part more than there are values.
    filled = F.zip_with(F.zip_with(found, new, lambda old, own: F.coalesce(own, old)), F.split(text, ANY, -1), lambda value, between: F.concat(between, F.coalesce(value, F.lit(""))))
    replaced = marked.withColumn(text_column, F.when(F.size(found) > 0, F.array_join(filled, "")).otherwise(text))
    if count_column:
        replaced = replaced.withColumn(count_column, F.size(F.filter(new, lambda v: v.isNotNull())).cast("long"))
    return replaced.drop(found, new)


def pseudonymous_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms, under the key in the session setting ``spark.tableworks.pseudonymKey``.

    Without one it fails, as anybody could undo the pseudonyms.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_pseudonyms(docs, spark.conf.get(KEY_SETTING, ""), count_column="n_replaced")
