"""Run streaming jobs with exactly-once micro-batch processing, on incoming files or a replay of a stored table."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.files import SharedPath
from feedloom.operators.joins import matching
from feedloom.sinks.layouts import RAW_WRITE_OPTIONS
from feedloom.sinks.store import Release, Store
from feedloom.sinks.tables import Table
from feedloom.sources.tables import SCHEMAS, read_table
from feedloom.tuning import count_scan_partitions
from feedloom.workspace import run_concurrently, short_lived_stages, stage

type Loads = list[tuple[Table, DataFrame]]

REPLAY = "replay"

_FINGERPRINT = "struct(xxhash64(1, *), xxhash64(2, *)) AS fingerprint"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates stored tables from one input table.

    ``loads`` takes a micro-batch and the store as of the previous batch, and returns the rows to load into each
    table. All state is kept in those tables, not on the executors. ``arrival`` is the name of the input's arrival
    timestamp column.
    """

    source: str
    arrival: str
    loads: Callable[[DataFrame, Store], Loads]

    def start(
        self,
        store: Store,
        folder: str,
        *,
        files_per_batch: int,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from ``folder`` every ``interval`` or, if unset, process the available files and stop."""

        def load_batch(batch: DataFrame, release: Release) -> None:
            run_concurrently(
                store.spark,
                [
                    partial(table.load, release, df)
                    for table, df in self.loads(batch, store)
                ],
            )

        return publish_batches(
            store,
            read_input_stream(store.spark, self.source, folder, files_per_batch),
            load_batch,
            interval,
        )

    def replay(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, batches: int
    ) -> Store:
        """Backfill a store by streaming the entire input table through the job in arrival order."""
        store = Store(spark, out_dir)
        folder = f"{store.folder}/{REPLAY}"
        files_per_batch = prepare_replay(
            read_table(spark, data_dir, self.source), self.arrival, folder, batches
        )
        self.start(store, folder, files_per_batch=files_per_batch).awaitTermination()
        return store


def read_input_stream(
    spark: SparkSession, source: str, folder: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files in ``folder`` as a stream, using the schema of the input table ``source``."""
    return (
        spark.readStream.schema(SCHEMAS[source])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def publish_batches(
    store: Store,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Release], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch and publishes the result as one release.

    The checkpoint is kept in the store, so restarting with the same store resumes the query. A batch that Spark
    retries after a restart is skipped if its release already exists.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not store.has_release(label := f"batch-{batch_id}"):
            with short_lived_stages(), store.publish(label) as release:
                process_batch(batch, release)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{store.folder}/checkpoint"
    )
    return writer.foreachBatch(publish).trigger(**trigger).start()


def prepare_replay(df: DataFrame, arrival_col: str, folder: str, batches: int) -> int:
    """Write ``df`` to replay files ordered by ``arrival_col`` and return the number of files per batch.

    Rows are written only once per folder, so an interrupted replay resumes with the same batches and a later replay
    streams only the rows added to the input since.
    """
    spark = df.sparkSession
    if not _list_part_files(spark, folder):
        _write_replay_files(df, arrival_col, folder, batches)
    else:
        stored_fingerprints = (
            spark.read.schema(df.schema).parquet(folder).selectExpr(_FINGERPRINT)
        )
        new_fingerprints = stage(
            df.selectExpr(_FINGERPRINT).subtract(stored_fingerprints), "gained_rows"
        )
        if not new_fingerprints.isEmpty():
            new_rows = matching(
                df.selectExpr("*", _FINGERPRINT), new_fingerprints
            ).drop("fingerprint")
            _write_replay_files(new_rows, arrival_col, folder, batches)
    return max(1, len(_list_part_files(spark, folder)) // batches)


def _write_replay_files(
    df: DataFrame, arrival_col: str, folder: str, batches: int
) -> None:
    spark = df.sparkSession
    existing_files = set(_list_part_files(spark, folder))
    partitions_per_batch = max(1, count_scan_partitions(df))
    # All rows of a download share one arrival timestamp, so break ties on the leading columns, which identify a row.
    partitioned = df.repartitionByRange(
        batches * partitions_per_batch, arrival_col, *df.columns[:2]
    )
    partitioned.write.options(**RAW_WRITE_OPTIONS).mode("append").parquet(folder)
    # The file source reads the oldest files first, so set modification times to match arrival order.
    now_ms = time.time_ns() // 1_000_000
    for age_ms, path in enumerate(
        path
        for path in reversed(_list_part_files(spark, folder))
        if path not in existing_files
    ):
        SharedPath(spark, path).set_modified(now_ms - age_ms)


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    return list(SharedPath(spark, f"{folder}/part-*").matches())
