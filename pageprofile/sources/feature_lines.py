"""Reading exported feature records from JSON text lines.

Lines are parsed once into Spark's VARIANT type (``try_parse_json``), which
keeps the JSON type of every value, and the record is read with a declared
layout: text fields must be JSON strings, counts are JSON numbers or decimal
text, ``has_infobox`` is a JSON boolean.  Everything stays in JVM
expressions, so the parse runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageprofile.functions.expressions import computed_once
from pageprofile.schemas import COUNT_FIELDS, FEATURE_COLUMNS, TEXT_FIELDS

BOM = "﻿"
# A trimmed decimal number, exponent allowed.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A non-negative whole number written as digits.
DIGITS_TEXT = r"^[0-9]+$"
# ISO-8601 local date-time without zone, fraction optional.
ISO_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

RECORD_COLUMNS = [
    "batch_id",
    "line_no",
    "title",
    "url",
    "url_hash",
    "scraped_at",
    "first_paragraph",
    "page_length_chars",
    "num_sections",
    "num_references",
    "has_infobox",
    "num_infobox_rows",
    "num_categories",
    "num_images",
]


# ASCII white space trimmed from both ends of lines and texts.
WHITE_SPACE = " \t\n\r\f\u000b"


def _trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def without_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BOM, "")


def field(v: Column, name: str) -> Column:
    """The value at key ``name`` as VARIANT: SQL NULL when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(value: Column) -> Column:
    return F.schema_of_variant(value)


def is_numeric(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def text_value(v: Column, name: str) -> Column:
    value = field(v, name)
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def count_value(v: Column, name: str) -> Column:
    """A count as DOUBLE: JSON number as is, decimal text as its number, 'NaN' text as NaN."""
    return count_of(field(v, name))


def count_of(value: Column) -> Column:
    """``count_value`` of a VARIANT value (usable inside higher-order functions)."""
    t = json_type(value)
    text = _trim_ws(F.try_variant_get(value, "$", "string"))
    return (
        F.when(is_numeric(t), F.try_variant_get(value, "$", "double"))
        .when((t == "STRING") & text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when((t == "STRING") & (F.lower(text) == "nan"), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def counts_array(v: Column) -> Column:
    """The six counts of ``COUNT_FIELDS`` as an array of DOUBLE, converted in one function.

    Converting inside a higher-order function keeps the generated code small
    and evaluates each value once.
    """
    return F.transform(F.array(*[field(v, c) for c in COUNT_FIELDS]), count_of)


def bool_value(v: Column, name: str) -> Column:
    value = field(v, name)
    return F.when(json_type(value) == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))


def parse_line(line: Column) -> Column:
    """The line's one JSON value as VARIANT; null if it is no JSON, or if more text follows the value.

    Parsed as the first element of an array with a fixed end, as the parser ignores what
    comes after a complete value.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), _trim_ws(without_bom(line)), F.lit(',"end"]')))
    alone = lambda v: (F.try_variant_get(v, "$[1]", "string") == "end") & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.transform(F.array(framed), lambda v: F.when(alone(v), F.try_variant_get(v, "$[0]", "variant")))[0]


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session's JSON parser take an object that repeats a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parsed(lines: DataFrame) -> DataFrame:
    """Lines with their VARIANT parse in ``v`` (null when the line is not JSON).

    Lines that already carry ``v`` are returned as they are, so a caller can
    parse once, persist, and hand the result to several steps.
    """
    if "v" in lines.columns:
        return lines
    allow_repeated_keys(lines.sparkSession)
    return lines.select("*", computed_once(parse_line(F.col("line"))).alias("v"))


def is_valid_record(v: Column) -> Column:
    """A JSON object whose url_hash is non-empty text."""
    key = text_value(v, "url_hash")
    return key.isNotNull() & (F.length(key) > 0)


def to_record(v: Column, counts: Column) -> list[Column]:
    return [
        *[text_value(v, name).alias(name) for name in TEXT_FIELDS],
        *[counts[i].alias(name) for i, name in enumerate(COUNT_FIELDS)],
        bool_value(v, "has_infobox").alias("has_infobox"),
    ]


def valid_records(lines: DataFrame) -> DataFrame:
    """Valid lines with their parse ``v`` and their six counts in ``counts``."""
    p = parsed(lines).filter(is_valid_record(F.col("v")))
    return p.select("*", counts_array(F.col("v")).alias("counts"))


def read_features_jsonl(lines: DataFrame) -> DataFrame:
    """One typed record per valid line, keeping batch_id and line_no."""
    valid = valid_records(lines)
    return valid.select("batch_id", "line_no", *to_record(F.col("v"), F.col("counts"))).select(
        *RECORD_COLUMNS
    )


def count_invalid_lines(lines: DataFrame) -> DataFrame:
    """Per batch, the lines that give no record (not JSON, not an object, or no url_hash)."""
    p = parsed(lines).select("batch_id", is_valid_record(F.col("v")).alias("ok"))
    return p.groupBy("batch_id").agg(F.count_if(~F.coalesce(F.col("ok"), F.lit(False))).alias("invalid_lines"))


def cast_features(lines: DataFrame) -> DataFrame:
    """The six counts of each valid record as doubles, with how many present values were lost."""
    p = valid_records(lines)
    v, counts = F.col("v"), F.col("counts")
    given = F.array(*[field(v, c).isNotNull() & ~F.is_variant_null(field(v, c)) for c in COUNT_FIELDS])
    lost = F.zip_with(given, counts, lambda g, x: g & x.isNull())
    malformed = F.size(F.filter(lost, lambda b: b))
    return p.select(
        "batch_id",
        "line_no",
        *[counts[COUNT_FIELDS.index(c)].alias(c) for c in FEATURE_COLUMNS],
        malformed.cast("int").alias("malformed"),
    )


def supplied(v: Column, name: str) -> Column:
    """True when the line's object has the key, even with a null value."""
    return field(v, name).isNotNull()


# -- validation -----------------------------------------------------------------


def _count_ok(value: Column) -> Column:
    """An absent or null count, a non-negative whole JSON number, or trimmed digit text."""
    t = json_type(value)
    d = F.try_variant_get(value, "$", "double")
    whole = is_numeric(t) & (d >= 0) & (d == F.floor(d))
    digits = (t == "STRING") & _trim_ws(F.try_variant_get(value, "$", "string")).rlike(DIGITS_TEXT)
    return value.isNull() | F.is_variant_null(value) | F.coalesce(whole | digits, F.lit(False))


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of each feature line, null when every check passes."""
    allow_repeated_keys(lines.sparkSession)
    p = lines.select("*", computed_once(parse_line(F.col("line"))).alias("v"))
    v = F.col("v")
    staged = p.select(
        "*",
        field(v, "url_hash").alias("_fk"),
        field(v, "url").alias("_fu"),
        text_value(v, "scraped_at").alias("_stamp"),
        F.schema_of_variant(v).startswith("OBJECT").alias("_object"),
        F.exists(F.array(*[field(v, c) for c in COUNT_FIELDS]), lambda f: ~_count_ok(f)).alias("_bad_count"),
    )
    fk, fu, stamp = F.col("_fk"), F.col("_fu"), F.col("_stamp")
    key = F.try_variant_get(fk, "$", "string")
    url = F.try_variant_get(fu, "$", "string")
    no_key = fk.isNull() | F.is_variant_null(fk) | fu.isNull() | F.is_variant_null(fu) | (key == "") | (url == "")
    stamp_ok = stamp.rlike(ISO_LOCAL_TIME) & F.try_to_timestamp(
        F.substring(stamp, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")
    ).isNotNull()
    reason = (
        F.when(_trim_ws(F.col("line")) == "", "blank")
        .when(v.isNull() | ~F.coalesce(F.col("_object"), F.lit(False)), "not_json")
        .when(no_key, "no_key")
        .when(key != F.md5(url), "hash_mismatch")
        .when(~F.coalesce(stamp_ok, F.lit(False)), "bad_time")
        .when(F.col("_bad_count"), "bad_count")
    )
    return staged.select(*lines.columns, reason.alias("reason"))


def validate_feature_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (quarantined rows with their reason, passing lines unchanged)."""
    checked = with_rejection_reason(lines)
    quarantined = checked.filter(F.col("reason").isNotNull()).select("batch_id", "line_no", "reason")
    passing = checked.filter(F.col("reason").isNull()).drop("reason")
    return quarantined, passing
