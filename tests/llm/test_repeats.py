import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.arrays import unpack
from salesmart.llm.repeats import remove_repeated_spans, repeated_spans
from salesmart.llm.suffix_sort import find_anchor_runs, sort_suffixes
from tests.llm.corpus import documents, replace_words, make_edge_case_rows, prose
from tests.support import ordered, rows_of


def sliding_windows(text, window):
    return [text[start : start + window] for start in range(len(text) - window + 1)]


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, window))
    for (doc_id, _), text in zip(rows, texts):
        covered = bytearray(len(text))
        for start, ngram in enumerate(sliding_windows(text, window)):
            if counts[ngram] > 1:
                covered[start : start + window] = b"x" * window
        remainder = bytes(
            byte for byte, is_repeated in zip(text, covered) if not is_repeated
        )
        yield doc_id, len(text), [
            run.span() for run in re.finditer(b"x+", covered)
        ], remainder


@settings(deadline=None)
@given(st.text("a\xff", min_size=30, max_size=90), st.integers(1, 27))
def test_suffixes_are_sorted_and_grouped_to_requested_depth(text, depth):
    data = text.encode("latin-1") * 2
    keys = [
        (start % 2, prefix) for start, prefix in enumerate(sliding_windows(data, depth))
    ]
    starts = np.arange(len(keys))
    order, group_starts = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth
    )
    assert [keys[start] for start in order] == sorted(keys)
    assert [keys[start] for start in order[group_starts]] == sorted(set(keys))


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=60), max_size=5), st.integers(1, 30))
def test_every_window_has_one_content_defined_anchor(texts, window):
    texts = [*texts, "c".join(texts)]
    data, offsets = unpack(pa.array(texts))
    anchored_windows = [
        (
            row,
            data[start + step : start + step + window].tobytes().decode(),
            anchor_offset - step,
            anchor,
        )
        for row, start, count, anchor_offset, anchor in zip(
            *find_anchor_runs(data, offsets, window)
        )
        for step in range(count)
    ]
    all_windows = [
        (row, ngram)
        for row, text in enumerate(texts)
        for ngram in sliding_windows(text, window)
    ]
    assert [entry[:2] for entry in anchored_windows] == all_windows
    assert len({entry[1:] for entry in anchored_windows}) == len(
        {ngram for _, ngram in all_windows}
    )


@pytest.mark.parametrize(
    ("window", "max_bucket_pieces"), [(200, 10_000), (200, 3), (9, 10_000)]
)
def test_repeated_spans_match_brute_force(spark, window, max_bucket_pieces):
    passage = prose("passage", 80, "abcdefgh")
    base = prose("base", 200)
    rows = [
        *(
            (n, f"{prose(n, 40)}|{passage[: 120 + 9 * n]}#{prose(-n, 40)}")
            for n in range(1, 25)
        ),
        *((100 + n, replace_words(base, n, n % 4)) for n in range(20)),
        *(
            (200 + n, f"{n}{prose(n // 2 / 7, 99, 'stuvw')[: 199 + n // 2]}{n}")
            for n in range(6)
        ),
        *[(300, base[-150:]), (301, base[:150]), *make_edge_case_rows()],
    ]
    result_rows = repeated_spans(
        documents(spark, rows), window, max_bucket_pieces
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.remainder))
        for row in result_rows
    ]
    assert ordered(actual) == ordered(brute_force(rows, window))


def test_span_removal_preserves_schema_and_utf8_boundaries_and_drops_emptied_texts(
    spark,
):
    rows = [
        (1, "Aé-shared-éB"),
        (2, "CΩ-shared-èD"),
        (3, "twin text"),
        (4, "twin text"),
    ]
    unchanged_rows = [(5, None), (6, ""), (None, "nothing like it")]
    docs = documents(spark, [*rows, *unchanged_rows])
    deduplicated = remove_repeated_spans(docs, window=8)
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated.select("doc_id", "text")) == [
        (1, "AB"),
        (2, "CD"),
        *unchanged_rows,
    ]


def test_empty_input_returns_no_rows(spark):
    assert repeated_spans(documents(spark, [])).isEmpty()
