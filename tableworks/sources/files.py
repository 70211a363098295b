"""File readers.

Every reader takes paths (files, folders or glob patterns) and returns a lazy
``DataFrame``.  Self-describing formats (Parquet, ORC, Avro) keep their own
types and let Spark push filters and column selection into the scan.  Text
formats either keep every column as a string, infer types (one extra pass over
the data) or bind a declared schema by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Paths = str | Sequence[str]


def _paths(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


# Spark reads an unquoted empty field as the null token and a quoted empty
# field ("") as the empty string; it then turns any field equal to the null
# token into null.  A token that never occurs in text keeps "" apart from null.
DISTINCT_EMPTY = {"nullValue": "\u0000", "emptyValue": ""}


def _text_options(options: dict, empty_as_null: bool) -> dict:
    out = dict(options)
    if not empty_as_null and "nullValue" not in out:
        out.update(DISTINCT_EMPTY)
    return out


def read_csv(
    spark: SparkSession, paths: Paths, sep: str = ",", empty_as_null: bool = False, **options
) -> DataFrame:
    """CSV with a header line; every column is a string, text kept exactly.

    Empty fields are null; a quoted empty field is the empty string unless
    ``empty_as_null``.
    """
    options = _text_options(options, empty_as_null)
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**options)
        .csv(_paths(paths))
    )


def read_csv_inferred(spark: SparkSession, paths: Paths, sep: str = ",", **options) -> DataFrame:
    """CSV with a header line and inferred column types (costs one extra pass)."""
    return read_csv(spark, paths, sep=sep, inferSchema=True, **options)


def read_csv_typed(
    spark: SparkSession,
    paths: Paths,
    schema: T.StructType | str,
    header: bool = True,
    empty_as_null: bool = False,
    **options,
) -> DataFrame:
    """CSV bound to a declared schema by position.

    The declared names replace the file's header names; surplus file columns
    are dropped and cells that do not parse become null (permissive mode).
    """
    options = _text_options(options, empty_as_null)
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**options)
        .csv(_paths(paths))
    )


def read_csv_dialect(
    spark: SparkSession,
    paths: Paths,
    schema: T.StructType | str,
    sep: str = ";",
    quote: str = "*",
    escape: str | None = None,
    multiline: bool = True,
    date_format: str = "MM/dd/yyyy",
) -> DataFrame:
    """CSV in a custom dialect: separator, quote character, records spanning lines, date format.

    Multi-line files cannot be split, so each file is read by one task; keep
    such feeds in many moderate files.
    """
    return read_csv_typed(
        spark,
        paths,
        schema,
        sep=sep,
        quote=quote,
        escape=escape if escape is not None else quote,
        multiLine=multiline,
        dateFormat=date_format,
    )


def read_csv_nulls(
    spark: SparkSession, paths: Paths, null_value: str = "null", sep: str = ";"
) -> DataFrame:
    """Header CSV whose missing values are written as a token, with inferred types.

    Reading the token as null lets numeric columns still infer as numbers.
    """
    return read_csv(spark, paths, sep=sep, nullValue=null_value, inferSchema=True)


def _cp1252_high_block() -> tuple[str, str]:
    """The bytes 0x80-0x9F as ISO-8859-1 decodes them, and as Windows-1252 does.

    The two encodings agree everywhere else; bytes that Windows-1252 leaves
    undefined keep their ISO-8859-1 meaning.
    """
    latin, windows = [], []
    for b in range(0x80, 0xA0):
        raw = bytes([b])
        latin.append(raw.decode("latin-1"))
        try:
            windows.append(raw.decode("cp1252"))
        except UnicodeDecodeError:
            windows.append(raw.decode("latin-1"))
    return "".join(latin), "".join(windows)


def read_csv_encoded(
    spark: SparkSession,
    paths: Paths,
    encoding: str = "windows-1252",
    infer: bool = False,
    sep: str = ",",
) -> DataFrame:
    """Header CSV in a single-byte Windows code page.

    Spark's CSV reader does not accept ``windows-1252`` by default, so for that
    code page the bytes are read as ISO-8859-1 (which maps every byte) and the
    block 0x80-0x9F, where the two differ, is translated in a native
    expression; header names get the same mapping.  Other encodings are passed
    to Spark as they are.
    """
    name = encoding.lower().replace("_", "-")
    if name not in ("windows-1252", "cp1252", "cp-1252"):
        return read_csv(spark, paths, sep=sep, encoding=encoding, inferSchema=infer)
    latin, windows = _cp1252_high_block()
    df = read_csv(spark, paths, sep=sep, encoding="ISO-8859-1", inferSchema=infer)
    table = str.maketrans(latin, windows)
    cols = []
    for field in df.schema.fields:
        c = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, T.StringType):
            c = F.translate(c, latin, windows)
        cols.append(c.alias(field.name.translate(table)))
    return df.select(*cols)


def read_csv_globs(
    spark: SparkSession,
    globs: Paths,
    schema: T.StructType | str,
    date_format: str | None = None,
    **options,
) -> DataFrame:
    """One scan over every file matching any of several glob patterns, with a declared schema."""
    if date_format:
        options["dateFormat"] = date_format
    return read_csv_typed(spark, globs, schema, **options)


def read_json_lines(spark: SparkSession, paths: Paths, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON Lines: one record per line; nested structure inferred unless declared."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(_paths(paths))


def read_json_multiline(spark: SparkSession, paths: Paths, schema: T.StructType | str | None = None) -> DataFrame:
    """One JSON document (an object or an array of objects) per file."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.option("multiLine", True).json(_paths(paths))


def read_xml(
    spark: SparkSession, paths: Paths, row_tag: str = "row", schema: T.StructType | str | None = None
) -> DataFrame:
    """XML: one table row per element named ``row_tag``; a missing child reads as null."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(_paths(paths))


def read_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Plain text: one row per line in column ``value``, blanks kept."""
    return spark.read.text(_paths(paths))


# The Avro source class; the short name "avro" is not registered in every build.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, paths: Paths) -> DataFrame:
    """Avro container files."""
    return spark.read.format(AVRO_FORMAT).load(_paths(paths))


def write_avro(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Avro container files."""
    df.write.format(AVRO_FORMAT).mode(mode).save(path)


def read_orc(spark: SparkSession, paths: Paths) -> DataFrame:
    """ORC files through Spark's native vectorised reader."""
    return spark.read.orc(_paths(paths))


def read_parquet(spark: SparkSession, paths: Paths) -> DataFrame:
    """Parquet files; filters and column selection reach the scan."""
    return spark.read.parquet(*_paths(paths))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
