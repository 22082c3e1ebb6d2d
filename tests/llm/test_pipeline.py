"""Pipeline and query tests on tables with injected duplicates and synthetic toxic text."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm import queries, stages
from salesmart.operators.frames import create_literal_df
from tests.llm.corpus import documents, replace_words, prose
from tests.llm.test_toxicity import make_labelled_rows
from tests.support import ordered, rows_of

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = prose("passage", 60)
INJECTED_TEXTS = {
    500: prose("copied", 200),
    501: prose("copied", 200).replace(" ", "\n "),
    502: replace_words(prose("copied", 200), 1, 2),
    503: f"{prose('before', 90)}[{PASSAGE}]",
    504: f"({PASSAGE}){prose('after', 90)}",
    505: PASSAGE,
    506: None,
    507: "",
}


def write_folder(spark, folder, texts, labels):
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in texts.items()
    ]
    create_literal_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def is_held_out(doc_id, fold, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold


@pytest.fixture(scope="module")
def texts():
    return {
        doc_id: text for doc_id, text, _ in make_labelled_rows(range(300))
    } | INJECTED_TEXTS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    # Flip the held-out labels so that the tests fail if they leak into training.
    labels = [
        (doc_id, toxic ^ is_held_out(doc_id, 1, 3))
        for doc_id, _, toxic in make_labelled_rows(range(300))
    ]
    return write_folder(spark, tmp_path_factory.mktemp("corpus"), texts, labels)


def test_each_stage_processes_previous_stage_output(
    spark, folder, texts, tmp_path, byte_tokenizer
):
    segments = corpus_pipeline.run(spark, folder, str(tmp_path))
    remaining, dropped_by_stage = dict(texts), [
        range(0, 300, 5),
        [501, 507],
        [502],
        [505],
    ]
    for (stage_name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        remaining = {
            doc_id: text
            for doc_id, text in remaining.items()
            if doc_id not in dropped_ids
        }
        if stage_name == "repeated_passages":
            remaining |= {
                doc_id: remaining[doc_id].replace(PASSAGE, "") for doc_id in (503, 504)
            }
        expected = [
            (doc_id, text, "xx", None, len(text or ""))
            for doc_id, text in remaining.items()
        ]
        assert rows_of(spark.read.parquet(f"{tmp_path}/{stage_name}")) == expected

    packed = dict.fromkeys(remaining, b"")
    hf_tokenizer = byte_tokenizer.load()[0]
    for segment in segments.orderBy("start").collect():
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        packed[segment.doc_id] += segment.ids
    assert packed == {
        doc_id: as_bytes([*hf_tokenizer.encode(text or "").ids, 1])
        for doc_id, text in remaining.items()
    }


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_exact_dedup_removes_duplicate_rows_and_keeps_null_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, "one"),
        (3, "other"),
        (None, "nameless"),
    ]
    docs = documents(spark, rows)
    deduplicated = stages.drop_exact_copies(spark, docs, "")
    assert deduplicated.dtypes == docs.dtypes
    assert rows_of(deduplicated.select("doc_id", "text")) == ordered(
        set(rows) - {(2, "same")}
    )


def test_empty_tables_return_no_segments(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, {}, [])).isEmpty()


def test_classifier_queries_flag_held_out_rows(spark, folder, texts):
    scores = queries.toxicity_scores(spark, folder).select(
        "doc_id", "held_out", "predicted"
    )
    assert rows_of(scores) == [
        (n, is_held_out(n, 1, 3), n < 300 and n % 5 == 0) for n in texts
    ]
    languages = queries.document_languages(spark, folder).select(
        "doc_id", "held_out", "lang_pred"
    )
    expected = [
        (n, is_held_out(n, 2, 4), "xx" if text else "und") for n, text in texts.items()
    ]
    assert rows_of(languages) == expected


def test_tokenization_query_checksums_match_reference_tokenizer(
    spark, folder, texts, word_tokenizer
):
    hf_tokenizer = word_tokenizer.load()[0]
    expected_bpe = []
    expected_token_file = []
    start = 0
    for doc_id, text in texts.items():
        ids = hf_tokenizer.encode(text or "").ids
        payloads = (
            as_bytes(ids),
            hf_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_bpe.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_token_file.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(as_bytes([*ids, 2])))
        )
        start += len(ids) + 1
    assert rows_of(queries.bpe_round_trip(spark, folder)) == expected_bpe
    assert rows_of(queries.token_file_round_trip(spark, folder)) == expected_token_file
