"""Streaming job for the status polls recorded while the platform builds export files."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.sql import exprs, literal, literals, lookup
from feedloom.sinks.store import Store
from feedloom.sinks.tables import KeyedTable, Table
from feedloom.sources.exports import FILE_KEY
from feedloom.sources.tables import SCHEMAS
from feedloom.streaming.runner import Loads, StreamJob

# Maps each terminal export status to the outcome for its file.
OUTCOMES = {
    "COMPLETED": "ready",
    "CANCELING": "canceled",
    "CANCELED": "canceled",
    "EXPIRED": "failed",
    "FAILED": "failed",
}

EXPORT_STATES = KeyedTable(
    name="export_states",
    schema="""shop_id BIGINT, file_id BIGINT, outcome STRING, started_at TIMESTAMP, ended_at TIMESTAMP,
        object_count BIGINT, error_code STRING, poll_count BIGINT""",
    key=FILE_KEY,
)
SEEN_POLLS = Table(name="seen_polls", schema=SCHEMAS["export_polls"])


def export_states(polls: DataFrame) -> DataFrame:
    """Compute each export's state. The earliest terminal poll sets the outcome, and later polls cannot change it."""
    is_terminal = f"status IN ({literals(OUTCOMES)})"
    terminal_poll = f"IF({is_terminal}, struct(polled_at AS ended_at, status, data_type, object_count, error_code), NULL)"
    outcome = lookup(
        "deciding.status",
        {status: literal(name) for status, name in OUTCOMES.items()},
        "'running'",
    )
    return (
        polls.dropDuplicates([*FILE_KEY, "polled_at"])
        .groupBy(*FILE_KEY)
        .agg(
            *exprs(
                "min(polled_at) AS started_at",
                "count(*) AS poll_count",
                f"min({terminal_poll}) AS deciding",
            )
        )
        .selectExpr(
            *FILE_KEY, f"{outcome} AS outcome", "started_at", "poll_count", "deciding.*"
        )
    )


def update_states(batch: DataFrame, store: Store) -> Loads:
    """Recompute the state of each export in the batch from its full poll history."""
    stored_polls = SEEN_POLLS.read(store, keys=batch.select(*FILE_KEY))
    return [
        (EXPORT_STATES, export_states(batch.unionByName(stored_polls))),
        (SEEN_POLLS, batch),
    ]


EXPORT_STATUS = StreamJob("export_polls", "polled_at", update_states)


def stream_export_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Track each export's state from its status polls to identify ready files and failed or canceled attempts."""
    return EXPORT_STATES.read(EXPORT_STATUS.replay(spark, data_dir, out_dir, batches))
