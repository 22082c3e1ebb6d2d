"""Pipeline stages that turn raw documents into training sequences, and a sequential runner.

Each stage takes the Spark session, the remaining documents and the input data directory. Every
stage except packing preserves its input columns, including any besides ``doc_id`` and ``text``.
Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.jaccard import jaccard_components
from salesmart.llm.queries import packed_pieces, toxicity_model
from salesmart.llm.repeats import remove_repeated_spans
from salesmart.llm.runtime import materialise, write_and_reload
from salesmart.llm.toxicity import drop_toxic
from salesmart.operators.frames import alias_columns
from salesmart.operators.joins import join_dimension

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by ``keep_flags``, which has a ``doc_id`` and ``kept`` for each input row.

    An id is retained if any of its flags is true, with one row per distinct text. Rows with a null
    id are always retained. Only dropped or duplicate ids are joined, so the texts are shuffled
    only if there are too many such ids to broadcast.
    """
    flags_by_id = (
        keep_flags.dropna()
        .groupBy("doc_id")
        .agg(*alias_columns(kept=F.max("kept"), rows=F.count("*")))
    )
    affected_ids = materialise(flags_by_id.filter("NOT kept OR rows > 1"), "verdicts")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
    unaffected_docs = join_dimension(keyed_docs, affected_ids, "doc_id", "left_anti")
    if (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        return unaffected_docs.select("doc.*")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "doc.text").orderBy(F.to_json("doc"))
    )
    ranked_docs = join_dimension(
        keyed_docs, duplicate_ids, "doc_id", "left_semi"
    ).withColumn("copy", row_number)
    return unaffected_docs.union(ranked_docs.filter("copy = 1").drop("copy")).select(
        "doc.*"
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``data_dir``."""
    return drop_toxic(docs, toxicity_model(spark, data_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the lowest ``doc_id``."""
    return _filter_kept_documents(
        docs, find_exact_duplicates(docs).select("doc_id", "kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    components = jaccard_components(docs, shingle_words=5, threshold=0.8)
    is_kept = (F.col("doc_id") == F.col("component_id")).alias("kept")
    return _filter_kept_documents(docs, components.select("doc_id", is_kept))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 200 bytes, dropping documents that become empty."""
    deduplicated = remove_repeated_spans(docs, window=200)
    if "n_chars" not in docs.columns:
        return deduplicated
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per piece with its token ids."""
    return packed_pieces(docs)


def run_stages(
    stages: Sequence[tuple[str, Stage]], docs: DataFrame, data_dir: str, folder: str
) -> DataFrame:
    """Run the stages in order, writing each output to ``folder/<name>`` and reading it back."""
    for name, stage in stages:
        docs = write_and_reload(
            stage(docs.sparkSession, docs, data_dir), f"{folder}/{name}"
        )
    return docs
