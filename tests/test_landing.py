"""Tests for landing file parsing. All input is synthetic, and malformed lines are intentional."""

import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.model import CUSTOMERS, ORDERS
from salesmart.operators.frames import create_literal_df
from salesmart.plans.silver import parse_landing_records
from salesmart.quality.queries import order_files_schema_drift
from salesmart.sources.landing import parse_csv_lines, parse_json_lines
from salesmart.streaming.queries import bronze_ingest_orders
from tests.support import get_executed_plan

COLUMNS = {"a": "string", "b": "string", "c": "string"}
FIELD_STRATEGY = st.text(" \t,\"\\#'xé\U0001f600", max_size=6)


def corrupt(line):
    return None, None, None, line


def parse_lines(spark, parser, lines):
    lines_df = create_literal_df(spark, [[line] for line in lines], "line_text string")
    return [tuple(row) for row in parser(lines_df, COLUMNS).collect()]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=2, max_size=4), min_size=30, max_size=60
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_lines_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().split("\r\n")[:-1]
    assert parse_lines(spark, parse_csv_lines, lines) == [
        (
            (*(field or None for field in record), None)
            if len(record) == 3
            else corrupt(line)
        )
        for record, line in zip(records, lines, strict=True)
    ]


def test_csv_line_with_too_many_fields_is_kept_as_corrupt_record(spark):
    line = "x," * 30_000
    assert parse_lines(spark, parse_csv_lines, [line]) == [corrupt(line)]


def test_parses_csv_field_with_many_commas_and_escaped_quotes(spark):
    line = 'x,"' + ',""' * 30_000 + '",y'
    assert parse_lines(spark, parse_csv_lines, [line]) == [
        ("x", ',"' * 30_000, "y", None)
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(st.sampled_from("abcA"), st.none() | FIELD_STRATEGY),
        min_size=20,
    )
)
def test_json_lines_round_trip(spark, records):
    lines = [json.dumps(record, ensure_ascii=i % 2) for i, record in enumerate(records)]
    assert parse_lines(spark, parse_json_lines, lines) == [
        (*map(r.get, "abc"), None) for r in records
    ]


def test_json_line_is_corrupt_unless_it_is_a_single_valid_object(spark):
    valid_json = '{"a": "x", "b": "y", "more": [1, {"c": null}]}'
    lines = [valid_json[:end] for end in range(1, len(valid_json))]
    suffixes = ("}", "]", ",", " x", valid_json, f",{valid_json}", ",null]", ",{}] }")
    lines += [valid_json + suffix for suffix in suffixes]
    lines += [
        f"[{valid_json}]",
        "null",
        "7",
        '"a"',
        "{'a': 'x'}",
        '{"a": NaN}',
        '{"a": 01}',
    ]
    assert parse_lines(spark, parse_json_lines, lines) == [
        corrupt(line) for line in lines
    ]


def test_validation_does_not_reparse_json(awkward):
    records_df = parse_landing_records(
        awkward.read("landing_order_files"), ORDERS, "json"
    )
    assert get_executed_plan(records_df).count("from_json") == 1
