"""Staging of intermediate tables in the cluster's shared folder.

Results used by several steps are materialized as Parquet under ``spark.checkpoint.dir``. This truncates lineage,
protects against executor loss, enables column pruning and gives Spark size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedloom.files import ScratchDirectory, escape_glob
from feedloom.operators.buckets import Buckets
from feedloom.tuning import is_local_mode

# By default, Parquet checks the row group size at most once every 100 rows.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 1 << 18,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

_scoped_scratch_folders: ContextVar[list[ScratchDirectory]] = ContextVar("short_lived")
_staging_folders: WeakKeyDictionary[DataFrame, ScratchDirectory] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, name: str) -> str:
    """Return a path in the shared folder that is unique across runs."""
    return f"{get_shared_folder(spark).rstrip('/')}/feedloom/{name}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame,
    name: str,
    buckets: Buckets | None = None,
    *,
    large_rows: bool = False,
) -> DataFrame:
    """Eagerly materialize ``rows`` to a temporary table that lasts until the application ends, and return it.

    Set ``large_rows`` to write small row groups, so that one row can be read without loading many others.
    """
    spark = rows.sparkSession
    folder = ScratchDirectory(spark, make_unique_path(spark, f"scratch/{name}"))
    _scoped_scratch_folders.get([]).append(folder)
    if buckets:
        buckets.write(rows, str(folder))
        table = buckets.read(
            spark, escape_glob(str(folder)), rows.schema.toNullable().toDDL()
        )
    else:
        # Dictionary encoding takes a quarter of the write time and saves little space on IDs and free text.
        writer = rows.write.mode("append").option("parquet.enable.dictionary", False)
        writer.options(**_SMALL_ROW_GROUPS if large_rows else {}).parquet(str(folder))
        table = spark.read.schema(rows.schema).parquet(str(folder))
    _staging_folders[table] = folder
    return table


def stage_with_metrics(
    rows: DataFrame, name: str, *aggregates: str, large_rows: bool = False
) -> tuple[DataFrame, list]:
    """Like :func:`stage`, but also return the values of the SQL ``aggregates``, observed during the write."""
    observation = Observation()
    metrics = [
        F.expr(f"{aggregate} AS measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    table = stage(rows.observe(observation, *metrics), name, large_rows=large_rows)
    return table, list(observation.get.values())


def get_staging_folder(table: DataFrame) -> str:
    """Return the storage path of a table created by :func:`stage`."""
    return str(_staging_folders[table])


def unstage(*tables: DataFrame) -> None:
    """Delete the files of tables created by :func:`stage`. The tables must not be read afterwards."""
    for table in tables:
        _staging_folders.pop(table).discard()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends rather than on garbage collection."""
    return session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def short_lived_stages() -> Iterator[list[ScratchDirectory]]:
    """Delete the tables staged in this context on exit, so that long-running applications do not leak storage."""
    folders: list[ScratchDirectory] = []
    token = _scoped_scratch_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in folders:
            folder.discard()


def frees_stages[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to delete its staged tables when it finishes, except those its result depends on."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_scope_folders = _scoped_scratch_folders.get([])
        with short_lived_stages() as folders:
            result = job(*args, **kwargs)
            input_folder_names = {file.split("/")[-2] for file in result.inputFiles()}
            outer_scope_folders.extend(
                folder for folder in folders if folder.name in input_folder_names
            )
            folders[:] = [
                folder for folder in folders if folder.name not in input_folder_names
            ]
        return result

    return wrapper


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that none is blocked by another's straggler tasks."""

    def run_with_active_session(action: Callable[[], T]) -> T:
        # A new thread has no active session, so Spark would fall back to its default settings. Some of these, such
        # as the codegen cache size, are read only once per application.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_active_session),
                action,
            )
            for action in actions
        ]
        return [future.result() for future in futures]
