"""Parquet directories bucketed by key, so that Spark can join and aggregate them without a shuffle."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.sql import literal


@dataclass(frozen=True)
class Buckets:
    """A bucketing spec: rows are hashed on ``key`` into ``count`` buckets, and each file is sorted by that key."""

    key: Sequence[str]
    count: int

    def write(
        self,
        rows: DataFrame,
        path: str,
        partition_cols: Sequence[str] = (),
        **options: int | str,
    ) -> None:
        """Write without a shuffle: each task writes one file per bucket and partition for which it has rows."""
        writer = (
            rows.write.partitionBy(*partition_cols)
            .bucketBy(self.count, *self.key)
            .sortBy(*self.key)
        )
        with _temporary_table_name(rows.sparkSession) as name:
            writer.saveAsTable(name, format="parquet", path=path, **options)

    def read(self, spark: SparkSession, pattern: str, schema: str) -> DataFrame:
        """Read all directories matching the glob ``pattern``. They must have been written with this bucketing spec."""
        key = ", ".join(self.key)
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS LOCATION {literal(pattern)}"""
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in its catalog. Dropping an external table leaves its files and query plans intact.
    """
    name = f"feedloom_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
