"""End-to-end export stream that ingests product files and status polls and publishes feeds from completed files.

A product file is *held* until the platform reports its export as ready and all its lines have arrived, and is then
*released*. Lines and polls can arrive in any order, so late data may release, correct or retract a file.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import exprs
from feedloom.jobs.feeds import PRODUCT_FEED_COLUMNS
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import union_all, find_new_rows
from feedloom.plans.export import write_export
from feedloom.plans.settings import FeedSettings, Scope
from feedloom.sinks.layouts import ArchiveLayout
from feedloom.sinks.quarantine import QUARANTINED_LINES, to_quarantine_rows
from feedloom.sinks.store import Release, Store
from feedloom.sinks.tables import KeyedTable, ShopTable, Table
from feedloom.sources.decode import decode
from feedloom.sources.exports import FILE_KEY, LINE_KEY
from feedloom.sources.formats import PRODUCTS
from feedloom.sources.tables import SCHEMAS, read_table
from feedloom.sources.verdicts import check_completeness
from feedloom.streaming.polls import SEEN_POLLS, export_states
from feedloom.streaming.runner import (
    REPLAY,
    read_input_stream,
    prepare_replay,
    publish_batches,
)
from feedloom.workspace import run_concurrently, stage, stage_with_metrics

RECEIVED_LINES = Table(
    name="arrived_lines", schema=SCHEMAS[PRODUCTS.table], layout=ArchiveLayout()
)
# One row per file that has received lines. A null ``hold_reason`` means the file is released.
PRODUCT_FILES = KeyedTable(
    name="product_files",
    schema="shop_id BIGINT, file_id BIGINT, lines_found BIGINT, lines_reported BIGINT, hold_reason STRING",
    key=FILE_KEY,
)
RELEASED_ROWS = ShopTable(
    name="released_rows",
    schema=", ".join(
        ["shop_id BIGINT", *(f"{name} STRING" for name in PRODUCT_FEED_COLUMNS)]
    ),
    id_column="item_group_id",
)

_HOLD_REASON = """CASE
    WHEN outcome IS NULL THEN 'not_polled'
    WHEN outcome != 'ready' THEN outcome
    WHEN verdict NOT IN ('complete', 'long', 'unreported') THEN verdict END"""
# Files are append-only, so this count changes whenever a file's contribution to the feed does.
_LINES_IN_FEED = "IF(hold_reason IS NULL, lines_found, 0)"


def start_feed_release(
    store: Store,
    lines: DataFrame,
    polls: DataFrame,
    shops: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query over the product ``lines`` and ``polls`` streams. They share a checkpoint, so batches mix both."""
    combined_stream = union_all(
        [lines.selectExpr("struct(*) AS line"), polls.selectExpr("struct(*) AS poll")]
    )
    return publish_batches(
        store, combined_stream, partial(_apply_batch, shops=shops), interval
    )


def _apply_batch(batch: DataFrame, release: Release, shops: DataFrame) -> None:
    """Revalidate the files affected by a batch and republish the feeds of shops whose released lines changed."""
    # Line text is read from the input files wherever it is needed and is copied only to the archive.
    store = release.store
    new_lines = batch.where("line IS NOT NULL").select("line.*")
    file_events = batch.selectExpr(
        *(f"coalesce(line.{name}, poll.{name}) AS {name}" for name in FILE_KEY), "poll"
    )
    file_events = stage(file_events.distinct(), "notices")
    new_polls = file_events.where("poll IS NOT NULL").select("poll.*")
    affected_files = stage(file_events.select(*FILE_KEY).distinct(), "touched_files")
    lines = (
        RECEIVED_LINES.scan(store, affected_files)
        .drop("release_no")
        .unionByName(new_lines)
    )
    polls = SEEN_POLLS.read(store, affected_files).unionByName(new_polls)

    stored_files = PRODUCT_FILES.read(store, affected_files.select(*SHOP_KEY))
    previous_counts = stored_files.selectExpr(
        *FILE_KEY, f"{_LINES_IN_FEED} AS lines_before"
    )
    validated = _validate_files(
        matching(lines.select(*LINE_KEY), affected_files), polls
    ).join(previous_counts, list(FILE_KEY), "left")
    is_changed = f"{_LINES_IN_FEED} != coalesce(lines_before, 0)"
    files, (change_count,) = stage_with_metrics(
        validated, "judged_files", f"count_if({is_changed})"
    )

    def publish_feeds() -> None:
        changed_shops = files.where(is_changed).select(*SHOP_KEY)
        current_files = union_all(
            [find_new_rows(stored_files, affected_files, FILE_KEY), files]
        )
        released_files = stage(
            matching(current_files.where("hold_reason IS NULL"), changed_shops).select(
                *FILE_KEY
            ),
            "released_files",
        )
        tables = {PRODUCTS.table: matching(lines, released_files), "shops": shops}
        export_run = write_export(
            release,
            tables.__getitem__,
            Scope.everyone(FeedSettings()),
            also_read=changed_shops,
        )
        RELEASED_ROWS.replace(
            release, export_run.select(*PRODUCT_FEED_COLUMNS), changed_shops
        )

    quarantined = to_quarantine_rows(decode(new_lines, PRODUCTS, {}), PRODUCTS.table)
    loads = [
        (RECEIVED_LINES, new_lines),
        (SEEN_POLLS, new_polls),
        (PRODUCT_FILES, files),
        (QUARANTINED_LINES, quarantined),
    ]
    writes = [partial(table.load, release, df) for table, df in loads]
    run_concurrently(store.spark, [publish_feeds, *writes] if change_count else writes)


def _validate_files(lines: DataFrame, polls: DataFrame) -> DataFrame:
    completeness = check_completeness(
        lines.selectExpr("*", f"'{PRODUCTS.data_type}' AS data_type"), polls
    ).where("lines_found > 0")
    states = completeness.join(
        export_states(polls).select(*FILE_KEY, "outcome"), list(FILE_KEY), "left"
    )
    return states.selectExpr(
        *FILE_KEY, "lines_found", "lines_reported", f"{_HOLD_REASON} AS hold_reason"
    )


def held_files(store: Store) -> DataFrame:
    """Return the files excluded from the feeds, each with its ``hold_reason``."""
    return PRODUCT_FILES.read(store).where("hold_reason IS NOT NULL")


def read_released_feeds(store: Store) -> DataFrame:
    """Return the published feed rows with each shop's ``held_files`` count."""
    held_counts = (
        held_files(store).groupBy(*SHOP_KEY).agg(*exprs("count(*) AS held_files"))
    )
    return join_lookup(RELEASED_ROWS.read(store), held_counts, SHOP_KEY).fillna(
        0, ["held_files"]
    )


def stream_feed_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Maintain each shop's default feed from incoming lines and polls, using only ready, fully received files."""
    store, streams = Store(spark, out_dir), []
    for source, arrival_col in (
        (PRODUCTS.table, "received_at"),
        ("export_polls", "polled_at"),
    ):
        folder = f"{store.folder}/{REPLAY}/{source}"
        files_per_batch = prepare_replay(
            read_table(spark, data_dir, source), arrival_col, folder, batches
        )
        streams.append(read_input_stream(spark, source, folder, files_per_batch))
    start_feed_release(
        store, *streams, read_table(spark, data_dir, "shops")
    ).awaitTermination()
    return read_released_feeds(store)
