"""Strict string parsing. Returns null where Spark's casts would trim, truncate or coerce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted string format for each data type.
TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "decimal": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

# Matches a quoted or unquoted CSV field and its trailing comma.
CSV_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast a string to ``data_type``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    base_type = data_type.partition("(")[0]
    return F.when(text.rlike(TYPE_PATTERNS[base_type]), text.try_cast(data_type))


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or contains only spaces."""
    return F.trim(text) == ""


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Unlike ``from_csv``, this never fails on a line."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(value.isNull() | (spark_type == "VOID"), "null")
        .when(
            spark_type.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"), F.lower(spark_type)
        )
        .otherwise("number")
    )
