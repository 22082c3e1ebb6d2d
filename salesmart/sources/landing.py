"""Read CSV and JSON Lines files from the landing zone without dropping malformed records.

An invalid value nulls only its own field. An unparseable line has null in every field and keeps
its raw text in ``corrupt_line``. Blank lines are skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from salesmart.functions.parsing import parse_csv_fields, is_blank, strict_cast
from salesmart.model import to_ddl_schema
from salesmart.operators.joins import join_dimension

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Multipart files are keyed by a hash. The original names are in this subdirectory, which Spark skips.
FILE_NAMES = "_file_names"

# Spark strips a BOM at the start of a file, and any line may be the first in a part file. Lines
# starting with a BOM or with the escape character (GUARD) are therefore prefixed with GUARD on write.
BYTE_ORDER_MARK, GUARD = "\ufeff", "\x1b"

# Matches a JSON string, or a digit sequence long enough that the parser could reject the line.
_LONG_NUMBER_PATTERN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+"?)|([0-9]{300})[0-9]++'

OTHER_FIELDS_COLUMN = "other_fields"


def read_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, in_parts: bool = False
) -> DataFrame:
    """Read the ``file_name`` and ``line_text`` of every line in ``folder``, as a batch or stream.

    With ``in_parts``, each logical file is a partition directory ``file_key=<hash of its name>``
    of part files, which lets multiple tasks write one large file in parallel.
    """
    line = F.col("value")
    if not in_parts:
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        lines = reader.schema("value string").text(folder)
        return lines.select(file_name.alias("file_name"), line.alias("line_text"))

    lines = reader.schema("value string, file_key string").text(folder, lineSep="\n")
    if not lines.isStreaming and not lines.inputFiles():
        lines = lines.limit(
            0
        )  # With no part files, Spark treats file_key as a data column.
    file_names_reader = lines.sparkSession.read.schema(
        "file_key string, file_name string"
    )
    file_names_df = file_names_reader.parquet(f"{folder}/{FILE_NAMES}/all").distinct()
    unescaped_line = F.when(line.startswith(GUARD), F.substr(line, F.lit(2))).otherwise(
        line
    )
    joined_df = join_dimension(lines, file_names_df, "file_key", "left")
    return joined_df.select("file_name", unescaped_line.alias("line_text"))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines like ``read_lines``, adding a ``line_no`` sort key for the order within a file."""
    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    return read_lines(spark.read, folder).withColumn("line_no", sort_key)


def _with_parsed_fields(lines: DataFrame, parse_expr: Column) -> DataFrame:
    """Add ``fields`` via ``explode`` so that downstream filters don't each re-parse the line."""
    non_blank_df = lines.filter(~is_blank(F.col("line_text")))
    return non_blank_df.withColumn("fields", F.explode(F.array(parse_expr)))


def with_json_object(lines: DataFrame, data_type: str) -> DataFrame:
    """Parse each line into a ``fields`` struct or map, null unless it is exactly one JSON object.

    Spark ignores anything after the first JSON value on a line. Parsing the line as the first of
    two array elements makes trailing text an error, unless the line closes that array itself.
    Oversized numbers, which would overflow any numeric type anyway, are truncated first.
    """
    text = F.col("line_text")
    truncated_text = F.regexp_replace(text, _LONG_NUMBER_PATTERN, "$1$2")
    line = F.when(F.octet_length(text) > 1000, truncated_text).otherwise(text)
    singleton_array, padded_array = (
        F.concat(F.lit("["), line, F.lit(suffix)) for suffix in ("]", ",null]")
    )
    parsed_df = _with_parsed_fields(
        lines, F.from_json(padded_array, f"array<{data_type}>", STRICT_JSON_OPTIONS)
    )
    is_well_formed = (F.size("fields") == 2) & (
        ~line.contains("]") | (F.json_array_length(singleton_array) == 1)
    )
    return parsed_df.withColumn("fields", F.when(is_well_formed, F.get("fields", 0)))


def _cast_fields(parsed_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    fields = F.col("fields")
    return parsed_df.select(
        *(
            strict_cast(fields[name], data_type).alias(name)
            for name, data_type in columns.items()
        ),
        *(name for name in parsed_df.columns if name not in ("fields", "line_text")),
        F.when(fields.isNull(), F.col("line_text")).alias("corrupt_line"),
    )


def parse_json_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` as JSON objects, ignoring top-level fields not listed in ``columns``."""
    string_schema = to_ddl_schema(dict.fromkeys(columns, "string"))
    return _cast_fields(with_json_object(lines, f"struct<{string_schema}>"), columns)


def parse_evolving_json_lines(
    lines: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Parse like ``parse_json_lines``, collecting extra non-null fields in an ``other_fields`` map.

    Strings are stored as decoded text and all other values as compact JSON.
    """
    parsed_df = with_json_object(lines, "map<string,string>")
    other_fields = F.map_filter(
        "fields", lambda key, value: value.isNotNull() & ~key.isin(*columns)
    )
    return _cast_fields(
        parsed_df.withColumn(OTHER_FIELDS_COLUMN, other_fields), columns
    )


def parse_csv_lines(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse ``line_text`` as CSV records with exactly the given columns, skipping header lines.

    Quotes in a quoted field are escaped by doubling, whitespace is kept, and empty fields are null.
    """
    records_df = lines.filter(F.col("line_text") != ",".join(columns))
    parsed_df = _with_parsed_fields(records_df, parse_csv_fields(F.col("line_text")))
    raw_values = {name: F.get("fields", index) for index, name in enumerate(columns)}
    fields = F.struct(
        *(F.when(value != "", value).alias(name) for name, value in raw_values.items())
    )
    is_well_formed = F.size("fields") == len(columns)
    return _cast_fields(
        parsed_df.withColumn("fields", F.when(is_well_formed, fields)), columns
    )


PARSERS = {"csv": parse_csv_lines, "json": parse_json_lines}
