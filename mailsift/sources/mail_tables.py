"""Reading stored mail tables: Parquet, Avro, JSON lines and the partitioned layouts."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsift.schema import MAIL_COLUMNS, MAIL_SCHEMA
from mailsift.sinks.mail_tables import AVRO_FORMAT


def read_parquet(spark, paths) -> DataFrame:
    """Rows of every listed Parquet location as one mail table, in schema column order.

    A location listed twice gives its rows twice. An empty list is an error.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths or [])
    if not paths:
        raise ValueError("at least one Parquet path is required")
    frames = [spark.read.parquet(p).select(*MAIL_COLUMNS) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionAll(f)
    return out


def read_avro(spark, path) -> DataFrame:
    """Avro container files written with the mail record schema."""
    return spark.read.format(AVRO_FORMAT).schema(MAIL_SCHEMA).load(path).select(*MAIL_COLUMNS)


def read_year_layout(spark, path) -> DataFrame:
    """The year-partitioned layout with ``year`` read back as a string."""
    schema = T.StructType(MAIL_SCHEMA.fields + [T.StructField("year", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path)


def read_year(spark, path, year) -> DataFrame:
    """One year of the year-partitioned layout; only that ``year=`` folder is read.

    The year reads back as a string, so ``0001`` stays ``0001``.
    """
    schema = T.StructType(MAIL_SCHEMA.fields + [T.StructField("year", T.StringType(), True)])
    key = f"{int(year):04d}" if str(year).isdigit() else str(year)
    return spark.read.schema(schema).parquet(path).where(F.col("year") == F.lit(key))


def read_sender_layout(spark, path) -> DataFrame:
    """The sender-partitioned layout with ``from`` read back as a string."""
    fields = [f for f in MAIL_SCHEMA.fields if f.name != "from"] + [T.StructField("from", T.StringType(), True)]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def sender_count(spark, path, address) -> DataFrame:
    """Messages of one sender in the sender-partitioned layout; only its folder is read."""
    rows = read_sender_layout(spark, path).where(F.col("from") == F.lit(address))
    return rows.agg(F.count(F.lit(1)).alias("count")).select(F.lit(address).alias("from"), "count")


CORRUPT_COLUMN = "_corrupt_record"

# Characters ignored around a JSON line: ASCII white space, including a trailing CR.
_LINE_PADDING = " \t\n\x0b\x0c\r"


# Fields whose JSON types the reader would convert instead of rejecting; they are parsed as
# variants, so their types can be checked without parsing the line a second time.
_STRINGS = ("uuid", "from", "subject", "body")
_STRING_LISTS = ("to", "cc", "bcc")
_ATTACHMENT_STRINGS = ("fileName", "mimeType")
#: The longest text that a JSON reader may return; its own default is 20 million characters.
_LONGEST = str(2**31 - 1)


def _json_schema():
    attachment = next(f for f in MAIL_SCHEMA.fields if f.name == "attachments").dataType.elementType
    attachment = T.StructType([T.StructField(f.name, T.VariantType() if f.name in _ATTACHMENT_STRINGS else f.dataType) for f in attachment.fields])
    special = {"mailFields": T.MapType(T.StringType(), T.VariantType()), "attachments": T.ArrayType(attachment)}
    special |= dict.fromkeys(_STRINGS + _STRING_LISTS, T.VariantType())
    return T.StructType([T.StructField(f.name, special.get(f.name, f.dataType)) for f in MAIL_SCHEMA.fields] + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def _typed(v, *kinds):
    return v.isNull() | F.schema_of_variant(v).isin("VOID", *kinds)


def _text(v):
    return F.try_variant_get(v, "$", "string")


def is_one_json_object(line):
    """Whether a text is one complete JSON object with nothing before or after it.

    The reader stops at the end of the first value it can make sense of. With a marker behind
    the line, in a list, the marker is only found if the line is exactly one value.
    """
    marked = F.concat(F.lit("["), line, F.lit(',{"_end":true}]'))
    items = F.from_json(marked, "array<struct<_end:boolean>>", {"allowSingleQuotes": "false", "maxStringLen": _LONGEST})
    return line.startswith("{") & F.coalesce((F.size(items) == 2) & F.get(items, 1)["_end"], F.lit(False))


def parse_json_lines(lines: DataFrame, column="value") -> DataFrame:
    """Parse JSON-lines mail exports with the fixed mail schema, never an inferred one.

    Returns every non-blank line with ``line`` (its trimmed text), ``good`` and the mail
    columns (NULL for bad lines). A line is good when it is one JSON object whose present
    fields have the schema's JSON types: strings for texts, header values and attachment
    names, a number for ``dateUtcEpoch``, a base64 string for attachment ``data``. Keys are
    case-sensitive, so ``RE`` and ``re`` both stay in the map.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false", "maxStringLen": _LONGEST}
    trimmed = F.btrim(F.col(column), F.lit(_LINE_PADDING))
    parsed = lines.select(trimmed.alias("line")).where(F.col("line") != F.lit("")).select("line", F.from_json("line", _json_schema(), options).alias("_rec"))
    rec = lambda name: F.col(f"_rec.`{name}`")
    good = is_one_json_object(F.col("line")) & F.col("_rec").isNotNull() & rec(CORRUPT_COLUMN).isNull()
    for name in _STRINGS:
        good = good & _typed(rec(name), "STRING")
    for name in _STRING_LISTS:
        good = good & _typed(rec(name), "ARRAY<STRING>", "ARRAY<VOID>")
    good = good & F.coalesce(F.forall(F.map_values(rec("mailFields")), lambda v: _typed(v, "STRING")), F.lit(True))
    for name in _ATTACHMENT_STRINGS:
        good = good & F.coalesce(F.forall(rec("attachments")[name], lambda v: _typed(v, "STRING")), F.lit(True))

    def value(name):
        if name in _STRINGS:
            return _text(rec(name))
        if name in _STRING_LISTS:
            return F.try_variant_get(rec(name), "$", "array<string>")
        if name == "mailFields":
            return F.transform_values(rec(name), lambda k, v: _text(v))
        if name == "attachments":
            fields = lambda a: F.struct(_text(a["fileName"]).alias("fileName"), a["size"].alias("size"), _text(a["mimeType"]).alias("mimeType"), a["data"].alias("data"))
            return F.transform(rec(name), lambda a: F.when(a.isNotNull(), fields(a)))
        return rec(name)

    checked = parsed.select("line", good.alias("good"), *[F.when(good, value(c)).alias(c) for c in MAIL_COLUMNS])
    # Counting good and bad lines as they are parsed also keeps later filters on ``good``
    # above the parse, so each line is parsed once.
    return checked.observe(
        f"json_lines_{uuid.uuid4().hex[:8]}",
        F.count_if("good").alias("good_lines"),
        F.count_if(~F.col("good")).alias("bad_lines"),
    )


def read_json_lines(lines: DataFrame, column="value") -> DataFrame:
    """Good JSON lines as mail rows, repeats kept; bad lines give no row."""
    return parse_json_lines(lines, column).where("good").select(*MAIL_COLUMNS)


def bad_json_lines(lines: DataFrame, column="value") -> DataFrame:
    """Non-blank lines that are not one well-typed JSON mail object, with their text."""
    return parse_json_lines(lines, column).where(~F.col("good")).select("line")


def read_json_files(spark, path) -> DataFrame:
    """JSON-lines files from storage, with the fixed mail schema."""
    return read_json_lines(spark.read.text(path))
