"""JDBC access to the relational database that serves the marts to applications."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesmart.session import is_local

SETTINGS_PREFIX = "spark.salesmart.serving."
URL_SETTING = f"{SETTINGS_PREFIX}url"
BATCH_ROWS = 5_000
STAGING_SUFFIX = "_staging"


class ServingDatabase:
    """A JDBC database with transactional DDL, such as PostgreSQL or Derby.

    ``properties``, including user and password, are passed to every connection. Executors write
    to the database directly, over at most ``max_connections`` connections per table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ) -> None:
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = max_connections
        self._drop_url: str | None = None

    def __enter__(self) -> ServingDatabase:
        return self

    def __exit__(self, *_: object) -> None:
        """Drop the database to free its memory if ``embedded`` created it; otherwise do nothing."""
        if self._drop_url:
            with suppress(
                Py4JJavaError
            ):  # Derby reports even a successful drop as an exception.
                getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(
                    self._drop_url
                )

    @classmethod
    def embedded(cls, spark: SparkSession) -> ServingDatabase:
        """Create an in-memory Derby database in the driver JVM, for testing in local mode."""
        system = getattr(spark._jvm, "java.lang.System")
        system.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        base_url = f"jdbc:derby:memory:serving_{uuid4().hex}"
        database = cls(spark, f"{base_url};create=true")
        database._drop_url = f"{base_url};drop=true"
        return database

    @classmethod
    def from_session(cls, spark: SparkSession) -> ServingDatabase:
        """Return the database at ``spark.salesmart.serving.url``, or an embedded one if unset.

        Other settings with that prefix, such as ``user``, become connection properties.
        """
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = properties.pop("url", None)
        return cls(spark, url, properties) if url else cls.embedded(spark)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def table_names(self) -> list[str]:
        """Return the sorted, lowercase names of the tables in the connection's schema."""
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), "%", None
            )
            names = []
            while result_set.next():
                if result_set.getString("TABLE_TYPE") == "TABLE":
                    names.append(result_set.getString("TABLE_NAME").lower())
        return sorted(names)

    def read(self, name: str) -> DataFrame:
        """Read a live table over a single connection."""
        return self.spark.read.jdbc(
            self.url, _validate_table_name(name), properties=self.properties
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        reader = self.spark.read.format("jdbc")
        return reader.options(url=self.url, query=sql, **self.properties).load()

    def stage(self, name: str, df: DataFrame) -> None:
        """Load rows into the staging table, overwriting any data left by an interrupted run."""
        if self._is_derby and "//" not in self.url and not is_local(self.spark):
            raise RuntimeError(
                f"Executors can't reach an embedded database; set {URL_SETTING}"
            )
        staging_table = _validate_table_name(name) + STAGING_SUFFIX
        options = {"batchsize": str(BATCH_ROWS), "numPartitions": str(self.connections)}
        df.write.jdbc(
            self.url, staging_table, "overwrite", {**self.properties, **options}
        )

    def staged_rows(self, name: str) -> int:
        """Return the row count of the staging table for ``name``."""
        return self.query(
            f"SELECT COUNT(*) AS n FROM {_validate_table_name(name)}{STAGING_SUFFIX}"
        ).first()[0]

    def promote(self, name: str) -> None:
        """Atomically replace the live table with the staging table."""
        live_table = _validate_table_name(name)
        rename_template = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        ddl_statements = (
            [f"DROP TABLE {live_table}"] if live_table in self.table_names() else []
        )
        ddl_statements.append(
            rename_template.format(live_table + STAGING_SUFFIX, live_table)
        )
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as statement:
            for ddl in ddl_statements:
                statement.executeUpdate(ddl)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC connection, committing on success and rolling back on error."""
        jvm = self.spark._jvm
        java_properties = getattr(jvm, "java.util.Properties")()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        driver_manager = getattr(jvm, "java.sql.DriverManager")
        with closing(
            driver_manager.getConnection(self.url, java_properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _validate_table_name(name: str) -> str:
    """Return ``name`` if it is a plain identifier that needs no quoting, or raise ValueError."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(f"Not a plain table name: {name!r}")
    return name
