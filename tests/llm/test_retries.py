"""Check that operators that number rows or write files are idempotent under task retries."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext

from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.packing import pack_documents
from salesmart.llm.warc import scan_warc, write_warc
from salesmart.session import CHECKPOINT_SETTING, build_session
from tests.llm.corpus import documents, prose
from tests.llm.test_fixity import CRAWLED_AT
from tests.support import rows_of


def results_without_and_with_failures(folder, tokenizer):
    """Must run in a separate process because the shared test session does not retry tasks."""
    spark_conf = {
        CHECKPOINT_SETTING: f"{folder}/shared",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    spark = build_session("local[2,2]", spark_conf)
    rows = [(n, prose(n % 25, 30)) for n in range(60)]
    documents(spark, rows, 2).select("doc_id", "text").write.parquet(f"{folder}/docs")
    baseline_df = spark.read.parquet(f"{folder}/docs")

    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 4 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            yield batch

    def run_operators(docs, archive_dir):
        pages = docs.selectExpr(
            "doc_id AS page_id", "'http://a.example' AS url", "text AS html"
        )
        write_warc(pages, archive_dir, CRAWLED_AT, file_bytes=3000)
        packed = pack_documents(docs, tokenizer, end_id=1, length=64)
        return list(
            map(
                rows_of,
                [scan_warc(spark, archive_dir), find_exact_duplicates(docs), packed],
            )
        )

    with spark:
        failing_df = baseline_df.mapInArrow(fail_first_attempt, baseline_df.schema)
        return run_operators(baseline_df, f"{folder}/steady"), run_operators(
            failing_df, f"{folder}/failing"
        )


def test_task_retries_do_not_drop_or_duplicate_rows(tmp_path, byte_tokenizer):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(
            results_without_and_with_failures, str(tmp_path), byte_tokenizer
        )
        baseline, retried = future.result()
    assert retried == baseline and all(len(rows) >= 60 for rows in baseline)
