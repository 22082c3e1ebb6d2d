"""Queries that run each corpus operator on a full table from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bpe import BytePairCodec
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.jaccard import jaccard_components
from salesmart.llm.language import identify_languages, train_language_model
from salesmart.llm.packing import pack_documents
from salesmart.llm.repeats import repeated_spans
from salesmart.llm.runtime import select_id_and_text, ensure_parallelism
from salesmart.llm.token_files import read_token_files, write_token_files
from salesmart.llm.tokenizing import TokenizerFile
from salesmart.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from salesmart.llm.vector_dedup import near_duplicate_vectors
from salesmart.operators.frames import alias_columns
from salesmart.session import create_scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_EOS_ID = 1
TOKEN_FILE_EOS_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the holdout fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.9, keeping one per cluster."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated spans of at least 200 bytes."""

    def add_span_length(total: Column, span: Column) -> Column:
        return total + span["end"] - span["start"]

    removal_stats = alias_columns(
        n_removed=F.aggregate("spans", F.lit(0).cast("long"), add_span_length),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2("remainder", 256),
    )
    doc_spans = repeated_spans(read_table(spark, data_dir, "documents"), window=200)
    return doc_spans.select("doc_id", "n_bytes", *removal_stats)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, keeping one per group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_holdout(1, 3))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout(1, 3), "score", predicted)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its ids and checksum."""
    texts = ensure_parallelism(select_id_and_text(docs))
    pieces = pack_documents(
        texts, TokenizerFile.read(BYTE_TOKENIZER), PACKING_EOS_ID, length=2048
    )
    position_columns = ["doc_tokens", "sequence_id", "offset"]
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_columns, "ids"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    digests = alias_columns(
        n_tokens=(F.length("ids") / 4).cast("long"),
        ids_sha256=F.sha2("ids", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )
    codec = BytePairCodec.compile(docs, TokenizerFile.read(WORD_TOKENIZER))
    return codec.round_trip(docs).select("doc_id", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language and flag the quarter held out of training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_holdout(2, 4)))
    )
    return predictions.select("doc_id", _is_holdout(2, 4), *predictions.columns[1:])


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read back each document's offset and checksum."""
    output_dir = create_scratch_dir(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, TokenizerFile.read(WORD_TOKENIZER), TOKEN_FILE_EOS_ID
    )
    stored_docs = read_token_files(spark, output_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_components(docs, shingle_words=3, threshold=0.9)
