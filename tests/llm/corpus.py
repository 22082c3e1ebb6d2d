"""Small synthetic text corpora for the tests."""

import random

from pyspark.sql import functions as F

from salesmart.operators.frames import create_literal_df

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "start",
    "hash",
    "digest",
    "block",
    "spans",
    "score",
    "doc",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two words",
    "it's 12,345.60 -- isn't it?!  'll  \n\n  Next.Line;a:b",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ǅ ﬁn Привет, мир ×÷",
    "no  break  em　 wide\u0085 next  line  o  m​ zero\x1c \x1f sep",
    "日本語のテキスト、 한국어 👩‍👩‍👧 \U0010ffff ﻿ \x00 \x7f",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a ́b .́ ≮",
]


def prose(
    seed,
    words,
    syllables=("ka", "lo", "mi", "tur", "en", "sé", "ba", "ish", "od", "ung"),
):
    """Generate text of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_words(text, seed, num_edits):
    """Return the text with up to ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(30)}"
    return " ".join(words)


def make_edge_case_rows(first_id=1000):
    """Build rows with edge-case and very long texts, a duplicate row, a duplicate id and null ids."""
    texts = [*EDGE_CASE_TEXTS, prose("long", 30_000), "z" * 3000, "ab " * 900]
    duplicate_row = (first_id - 1, prose("twice", 60))
    return [
        *enumerate(texts, first_id),
        *[duplicate_row, duplicate_row, (first_id - 1, prose("other", 60))],
        *[
            (None, prose("anonymous", 60)),
            (None, None),
            (-(2**63), "least"),
            (2**63 - 1, "most"),
        ],
    ]


def documents(spark, rows, num_partitions=3):
    """Create a partitioned DataFrame of ids and texts, with extra columns to expose collisions."""
    docs = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("unrelated")))


def reference_connected_components(ids, edges):
    """Map each id to its component by minimum-label propagation. A null id has no component."""
    labels = {node: node for node in ids}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
