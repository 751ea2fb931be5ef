"""Saved responses of the remote dataview service, read as Spark rows.

A response payload is one XML data set: an inline schema, then one element per
row named after the dataview, holding one child element per column. An absent
child is NULL and an empty one is ''. Payloads are split into row elements with
``regexp_extract_all`` and ``posexplode`` (the position is the row order), and
each declared column is one more regular-expression extraction, all inside one
``select``: the parsing stays in the JVM and scales with the number of
responses, which Spark spreads over tasks.

Text values are then converted to their declared types (``typed_ingest``):
every conversion is a built-in cast guarded by a pattern or range check, and a
row with a value that does not fit is set aside with the first failing column.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark type of each declared dataview type.
DECLARED_TYPES: dict[str, T.DataType] = {
    "Boolean": T.BooleanType(),
    "DateTime": T.TimestampNTZType(),
    "Decimal": T.DecimalType(38, 9),
    "Double": T.DoubleType(),
    "Int16": T.ShortType(),
    "Int32": T.IntegerType(),
    "Int64": T.LongType(),
    "String": T.StringType(),
    "UInt16": T.IntegerType(),
    "UInt32": T.LongType(),
    "UInt64": T.DecimalType(20, 0),
}

# Inclusive value range of each declared integer type.
INTEGER_RANGES: dict[str, tuple[int, int]] = {
    "Int16": (-(2**15), 2**15 - 1),
    "Int32": (-(2**31), 2**31 - 1),
    "Int64": (-(2**63), 2**63 - 1),
    "UInt16": (0, 2**16 - 1),
    "UInt32": (0, 2**32 - 1),
    "UInt64": (0, 2**64 - 1),
}

# XML's predefined entities; '&amp;' is decoded last so that '&amp;lt;' stays '&lt;'.
# Numeric character references are decoded before them.
XML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&"))

# XML schema type of each declared dataview type.
SCHEMA_TYPES = {
    "Boolean": "boolean",
    "DateTime": "dateTime",
    "Decimal": "decimal",
    "Double": "double",
    "Int16": "short",
    "Int32": "int",
    "Int64": "long",
    "String": "string",
    "UInt16": "unsignedShort",
    "UInt32": "unsignedInt",
    "UInt64": "unsignedLong",
}
ROWS_PER_RESPONSE = 500


class UnsupportedType(TypeError):
    """A declared column type that has no conversion."""


@dataclass(frozen=True)
class Field:
    name: str
    ordinal: int
    declared_type: str
    is_primary_key: bool


def declared_fields(fields: DataFrame, dataview: str) -> list[Field]:
    """The declared columns of one dataview, by ordinal.

    The catalogue holds a few dozen rows in all, so it is read to the driver to
    build the plan.
    """
    rows = (
        fields.where(F.col("dataview") == dataview)
        .select("column_name", "ordinal", "declared_type", "is_primary_key")
        .distinct()
        .orderBy("ordinal")
        .collect()
    )
    return [Field(r.column_name, int(r.ordinal), r.declared_type, bool(r.is_primary_key)) for r in rows]


def key_columns(fields: list[Field]) -> list[str]:
    return [f.name for f in fields if f.is_primary_key]


def _numeric_references(c: Column) -> Column:
    """Replace numeric character references (&#NNN; and &#xHH;) by their characters.

    Each distinct reference in the value is replaced in turn: its code point,
    written as four UTF-32 bytes, is decoded with the built-in charset decoder.
    """
    refs = F.array_distinct(F.regexp_extract_all(c, F.lit(r"&#([xX][0-9a-fA-F]+|[0-9]+);"), 1))

    def code_point(ref: Column) -> Column:
        hexa = F.when(F.lower(F.substring(ref, 1, 1)) == "x", F.substring(ref, 2, 16)).otherwise(
            F.conv(ref, 10, 16)
        )
        return F.decode(F.unhex(F.lpad(hexa, 8, "0")), "UTF-32")

    return F.aggregate(
        refs, c, lambda acc, ref: F.replace(acc, F.concat(F.lit("&#"), ref, F.lit(";")), code_point(ref))
    )


def decode_xml_text(c: Column) -> Column:
    """Decode character references, then the predefined entities ('&amp;' last)."""
    decoded = F.when(c.contains("&#"), _numeric_references(c)).otherwise(c)
    return reduce(lambda acc, pair: F.replace(acc, F.lit(pair[0]), F.lit(pair[1])), XML_ENTITIES, decoded)


# One child element of a row: its name (group 1) and its text (group 2; '' when empty or self-closing).
_CHILD = r"(?s)<([A-Za-z_][\w.-]*)(?:\s[^>]*?)?(?:/>|>(.*?)</\1>)"


def dataset_xml_scan(responses: DataFrame, fields: list[Field], dataview: str) -> DataFrame:
    """Rows of ``dataview`` in every response: response_id, row_order, then one text column per field.

    Each row element becomes a list of child names and one of their texts (two regular
    expressions per row, whatever the number of columns); a declared column is
    the text at the first place of its name, NULL when the child is absent.
    """
    row_pattern = rf"(?s)<{dataview}(?:\s[^>]*?)?(?:/>|>(.*?)</{dataview}>)"
    rows = responses.where(F.col("dataview") == dataview).select(
        "response_id",
        F.posexplode(F.regexp_extract_all(F.col("payload"), F.lit(row_pattern), 1)).alias("row_order", "_row"),
    )
    children = rows.select(
        "response_id",
        "row_order",
        F.regexp_extract_all(F.col("_row"), F.lit(_CHILD), 1).alias("_names"),
        F.regexp_extract_all(F.col("_row"), F.lit(_CHILD), 2).alias("_texts"),
    )

    def child(name: str) -> Column:
        # The first child of that name; NULL when there is none.
        return F.try_element_at("_texts", F.nullif(F.array_position("_names", name), F.lit(0)).cast("int"))

    return children.select(
        "response_id",
        F.col("row_order").cast("int").alias("row_order"),
        *[decode_xml_text(child(f.name)).alias(f.name) for f in fields],
    )


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def _integer(text: Column, declared: str) -> Column:
    lo, hi = INTEGER_RANGES[declared]
    digits = F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("decimal(38,0)"))
    in_range = digits.between(F.lit(Decimal(lo)).cast("decimal(38,0)"), F.lit(Decimal(hi)).cast("decimal(38,0)"))
    return F.when(in_range, digits)


def _convert(raw: Column, declared: str, text: Column | None = None) -> tuple[Column, Column]:
    """(converted value, ok) for one text column; NULL text always converts to NULL.

    ``text`` may pass the value with surrounding white space already removed.
    """
    target = DECLARED_TYPES[declared]
    if declared == "String":
        return raw, F.lit(True)
    text = _strip(raw) if text is None else text
    if declared in INTEGER_RANGES:
        parsed = _integer(text, declared)
    elif declared == "Decimal":
        integer_digits = F.length(F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9]*)", 1), r"^0+", ""))
        shape = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$") & (integer_digits <= 29)
        parsed = F.when(shape, text.try_cast("decimal(38,9)"))
    elif declared == "Double":
        parsed = F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))
    elif declared == "Boolean":
        low = F.lower(text)
        parsed = F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))
    elif declared == "DateTime":
        shape = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$")
        seconds = F.substring(text, 1, 19)
        fmt = F.lit("yyyy-MM-dd'T'HH:mm:ss")
        real = F.try_to_timestamp(seconds, fmt).isNotNull()
        parsed = F.when(shape & real, F.to_timestamp_ntz(seconds, fmt))
    else:
        raise UnsupportedType(declared)
    value = parsed.cast(target)
    return value, raw.isNull() | value.isNotNull()


def check_supported(fields: list[Field]) -> None:
    for f in fields:
        if f.declared_type not in DECLARED_TYPES:
            raise UnsupportedType(f"column {f.name} has unsupported declared type {f.declared_type}")


def first_unsupported(fields: list[Field]) -> Field | None:
    return next((f for f in fields if f.declared_type not in DECLARED_TYPES), None)


def convert_rows(rows: DataFrame, fields: list[Field]) -> DataFrame:
    """Text rows in their declared types, with the first column that does not convert (``_bad``) and its text (``_text``)."""
    check_supported(fields)
    # Each value is converted once, in its own column; the checks then only
    # compare the text with its converted value, which keeps generated code small.
    # Surrounding white space is removed once per value, in its own projection,
    # so that each conversion refers to a column rather than repeating the work.
    stripped = rows.select(
        "response_id", "row_order", *[F.col(f.name) for f in fields],
        *[_strip(F.col(f.name)).alias(f"_s_{f.name}") for f in fields if f.declared_type != "String"],
    )
    conv = {
        f.name: _convert(F.col(f.name), f.declared_type,
                         None if f.declared_type == "String" else F.col(f"_s_{f.name}"))[0]
        for f in fields
    }
    converted = stripped.select("response_id", "row_order", *[F.col(f.name) for f in fields],
                                *[value.alias(f"_v_{name}") for name, value in conv.items()])
    first_bad = F.coalesce(
        *[F.when(F.col(f.name).isNotNull() & F.col(f"_v_{f.name}").isNull(), F.lit(f.name)) for f in fields],
        F.lit(None).cast("string"),
    )
    bad_value = F.coalesce(*[F.when(F.col("_bad") == f.name, F.col(f.name)) for f in fields])
    return converted.withColumn("_bad", first_bad).select(
        "response_id", "row_order", *[F.col(f"_v_{f.name}").alias(f.name) for f in fields], "_bad", bad_value.alias("_text")
    )


def set_aside(converted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``convert_rows`` that fit their types, and those that do not, as ``typed_ingest`` returns them."""
    typed = converted.where(F.col("_bad").isNull()).drop("_bad", "_text")
    rejects = converted.where(F.col("_bad").isNotNull()).select(
        "response_id", "row_order", F.col("_bad").alias("column_name"), F.col("_text").alias("value")
    )
    return typed, rejects


def typed_ingest(rows: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Convert text rows to their declared types.

    Returns (typed rows, set-aside rows). A set-aside row names the first column,
    by ordinal, whose text does not convert, and that text as given.
    """
    return set_aside(convert_rows(rows, fields))


def _xml_element(f: Field) -> Column:
    """A column as a child element; nothing for NULL, so that it is read back as NULL."""
    value = F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS") if f.declared_type == "DateTime" else F.col(f.name).cast("string")
    escaped = reduce(lambda c, pair: F.replace(c, F.lit(pair[1]), F.lit(pair[0])), reversed(XML_ENTITIES), value)
    return F.coalesce(F.concat(F.lit(f"<{f.name}>"), escaped, F.lit(f"</{f.name}>")), F.lit(""))


def write_responses(rows: DataFrame, position: str, fields: list[Field], dataview: str, after_response: int) -> DataFrame:
    """Typed rows as responses that ``dataset_xml_scan`` reads, numbered from ``after_response`` + 1.

    ``position`` names the column that numbers the rows 1, 2, ...; a declared column that ``rows``
    lacks stays absent. Every response holds ``ROWS_PER_RESPONSE`` rows, the last one fewer.
    """
    check_supported(fields)
    page = F.floor((F.col(position) - 1) / ROWS_PER_RESPONSE).cast("int")
    order = (F.col(position) - 1) % ROWS_PER_RESPONSE
    row = F.concat(F.lit(f"<{dataview}>"), *[_xml_element(f) for f in fields if f.name in rows.columns], F.lit(f"</{dataview}>"))
    pages = rows.groupBy(page.alias("_page")).agg(F.array_sort(F.collect_list(F.struct(order.alias("n"), row.alias("xml")))).alias("_rows"))
    declared = "".join(f'<xs:element name="{f.name}" type="xs:{SCHEMA_TYPES[f.declared_type]}" minOccurs="0" />' for f in fields)
    head = (
        '<?xml version="1.0" encoding="utf-8"?><DataSet><xs:schema id="NewDataSet" xmlns:xs="http://www.w3.org/2001/XMLSchema">'
        f'<xs:element name="{dataview}"><xs:complexType><xs:sequence>{declared}</xs:sequence></xs:complexType></xs:element></xs:schema><NewDataSet>'
    )
    return pages.select(
        (F.lit(after_response) + 1 + F.col("_page")).cast("long").alias("response_id"),
        F.lit(dataview).alias("dataview"),
        F.lit("").alias("parameters"),
        (F.col("_page") * ROWS_PER_RESPONSE).alias("page_offset"),
        F.lit(ROWS_PER_RESPONSE).alias("page_limit"),
        F.current_timestamp().alias("fetched_at"),
        F.concat(F.lit(head), F.array_join("_rows.xml", ""), F.lit("</NewDataSet></DataSet>")).alias("payload"),
    )


def read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/dataview_response.parquet")


def read_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/dataview_field.parquet")
