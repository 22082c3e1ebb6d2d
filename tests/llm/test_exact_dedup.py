import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.exact_dedup import (
    ContentHashTable,
    collapse_whitespace,
    combine_duplicates,
    find_exact_duplicates,
    judge_records,
)
from salesmart.sql_specs import build_standalone_sql
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows


@settings(deadline=None)
@given(st.lists(st.text("a \t\n\x0b\x0c\r\x08\x0e\xa0")))
def test_collapses_whitespace_within_each_text(texts):
    collapsed = collapse_whitespace(pa.array(texts, pa.string())).to_pylist()
    assert collapsed == [re.sub("[ \t-\r]+", " ", text).encode() for text in texts]


def test_hash_table_resolves_collisions():
    table = ContentHashTable()
    content_ids = [table.number(-1 % 2**63, b"%d" % (i % 200)) for i in range(600)]
    assert content_ids == list(range(200)) * 3


def test_map_side_combine_emits_frequent_text_once_with_min_id():
    texts = [b"%20d" % (row % 3 and row) for row in range(3000)]
    docs = pa.table({"doc_id": range(3000, 0, -1), "text": texts})
    records = pa.Table.from_batches(
        combine_duplicates(docs.to_batches(50), 0, size=200)
    ).to_pylist()
    assert sorted(record["row"] for record in records) == list(range(3000))
    assert sum(record["copies"] for record in records) == 3000
    [frequent] = (record for record in records if record["content"] == b" 0")
    assert (frequent["doc_id"], frequent["copies"]) == (3, 1000)
    assert sum(record["leader"] == frequent["leader"] for record in records) == 1000


@pytest.mark.parametrize(
    "hash_of", [lambda n: n * 2654435761, lambda n: n << 52, lambda n: 7]
)
def test_spills_recursively_until_buckets_fit_and_cleans_up(tmp_path, hash_of):
    contents = [0 if row % 3 == 0 else row % 50 for row in range(300)]
    records = pa.table(
        {
            "leader": range(300),
            "row": range(300),
            "doc_id": [1000 - row for row in range(300)],
            "copies": [2] * 300,
            "hash": list(map(hash_of, contents)),
            "content": [b"%40d" % content for content in contents],
        }
    )
    batches = judge_records(records.to_batches(20), str(tmp_path), memory_bytes=300)
    first_batch = next(batches)
    assert any(tmp_path.iterdir())
    last_row = {content: row for row, content in enumerate(contents)}
    counts = Counter(contents)
    actual = (
        pa.Table.from_batches([first_batch, *batches]).sort_by("leader").to_pydict()
    )
    assert actual["keep_id"] == [1000 - last_row[content] for content in contents]
    assert actual["group_size"] == [2 * counts[content] for content in contents]
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("memory_bytes", "batch_rows"), [(500, "7"), (1 << 26, "10000")]
)
def test_duplicate_groups_match_reference_sql(
    spark, configure, memory_bytes, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    duplicates = [
        (n, prose(n % 3 and n % 40, 9).replace(" ", " \n"[: 1 + n % 2]))
        for n in range(300)
    ]
    docs = documents(
        spark,
        [*duplicates, *make_edge_case_rows(), (7000, "X"), (7001, " x"), (7002, "x ")],
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        expected = pa.table(connection.sql(build_standalone_sql("exact_copies")))
    result = find_exact_duplicates(docs, memory_bytes).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
