"""Build packed training sequences from raw documents: filter, deduplicate and pack."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import stages
from salesmart.llm.queries import read_table
from salesmart.session import build_session, create_scratch_dir

STAGES = [
    ("toxicity", stages.drop_toxic_documents),
    ("exact_dedup", stages.drop_exact_copies),
    ("near_dedup", stages.drop_near_copies),
    ("repeated_passages", stages.cut_repeated_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output.

    Each stage's result is written under ``output`` if given. Otherwise it is kept on shared
    scratch storage until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    return stages.run_stages(
        STAGES, docs, sf_dir, output or create_scratch_dir(spark, "pipeline")
    )


def main() -> None:
    """Run the pipeline from the command line and print the row count after each stage."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of every stage")
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    args = parser.parse_args()
    spark = build_session(args.master)
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count():,} rows")


if __name__ == "__main__":
    main()
