"""Helpers for running Python on executors and persisting intermediate tables to shared storage."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from functools import lru_cache, partial
from itertools import accumulate, count
from pathlib import Path
from typing import Any, TypeVar
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.frames import create_literal_df
from salesmart.session import create_scratch_dir, get_shared_dir
from salesmart.sources.filesystem import ManagedFolder

Batches = Iterable[pa.RecordBatch]
T = TypeVar("T")

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_cache_clearers: list[Callable[[], None]] = []


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and a path within it."""
    scheme = re.match(r"([a-z][a-z0-9]*):/", location)
    if not scheme or scheme[1] == "file":
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/+", "/", location))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location.rstrip("/")))


def write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Write a uniquely named file to shared storage, retained until the application ends."""
    scratch_dir = create_scratch_dir(spark, "salesmart")
    location = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}{suffix}"
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    ) as sink:
        sink.write(content)
    return location


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors once per context, so it need not be installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(write_shared_file(spark, ".zip", buffer.getvalue()))
    _contexts_with_package.add(spark.sparkContext)


def kept_between_tasks(func: Callable[[Any], T]) -> Callable[[Any], T]:
    """Cache the latest result of ``func`` in the Python worker until it runs a different step."""
    cached = lru_cache(maxsize=1)(func)
    _cache_clearers.append(cached.cache_clear)
    return cached


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers stay alive during later steps."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # NumPy arrays use the same allocator.


@lru_cache(maxsize=1)
def _clear_caches_on_step_change(step: str) -> None:
    """Clear the worker's caches. ``lru_cache`` ensures this runs only when ``step`` changes."""
    for clear_cache in _cache_clearers:
        clear_cache()
    release_memory()


def _run_task(
    batches: Batches, work: Callable[[Batches], Batches], step: str
) -> Batches:
    _clear_caches_on_step_change(step)
    yield from work(batches)
    release_memory()


def map_batches(
    df: DataFrame, work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition as a stream of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_run_task, work=work, step=uuid4().hex), schema)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition by row hash if there are too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, F.xxhash64(*df.columns))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias("text")
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` as bytes, to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files as soon as the query finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back."""
    with _shuffle_cleanup(df.sparkSession):
        df.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to shared storage, retained until the application ends."""
    return write_and_reload(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")


class Workspace:
    """A temporary directory on shared storage for one operator's tables, removed on exit."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.folder = ManagedFolder(spark, get_shared_dir(spark), label)
        self._numbers = count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` so later steps get accurate size statistics and column pruning."""
        return write_and_reload(df, f"{self.folder.path}/{next(self._numbers)}")


def with_global_offset(df: DataFrame, size_col: str) -> DataFrame:
    """Convert ``start`` from an offset within each stored ``part`` to a global one, in part order.

    This is the second pass of a prefix sum. One total per part is collected and broadcast.
    """
    totals = sorted(df.groupBy("part").agg(F.sum(size_col)).collect())
    base_offsets = [0, *accumulate(total for _, total in totals)]
    part_offsets = zip((part for part, _ in totals), base_offsets)
    offsets_df = create_literal_df(df.sparkSession, part_offsets, "part int, base long")
    joined = df.join(F.broadcast(offsets_df), "part")
    return joined.withColumn("start", F.col("base") + F.col("start")).drop(
        "part", "base"
    )
