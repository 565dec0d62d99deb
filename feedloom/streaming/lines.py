"""Streaming jobs for product export lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.catalog.keys import VARIANT_KEY
from feedloom.functions.sql import exprs
from feedloom.functions.times import truncate_to_utc_hour
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import find_new_rows
from feedloom.sinks.quarantine import QUARANTINED_LINES, to_quarantine_rows
from feedloom.sinks.store import Store
from feedloom.sinks.tables import CounterTable, KeyedTable, Table
from feedloom.sources.decode import decode
from feedloom.sources.exports import (
    FILE_KEY,
    LINE_KEY,
    is_of_kind,
    assign_owners_by_position,
    with_block,
)
from feedloom.sources.formats import PRESENTMENT_PRICE, PRODUCT, PRODUCTS, VARIANT
from feedloom.sources.line_sets import build_line_bitmaps, exclude_seen_lines
from feedloom.streaming.runner import Loads, StreamJob
from feedloom.workspace import stage, stage_with_metrics

STAGED_VARIANTS = KeyedTable(
    name="staged_variants",
    schema="""shop_id BIGINT, variant_id BIGINT, product_id BIGINT, file_id BIGINT, line_no BIGINT, sku STRING,
        price STRING, presentment_count BIGINT""",
    key=VARIANT_KEY,
    precedence=["-file_id", "-line_no"],
)
# The minimal per-line state needed to assign owners to lines that arrive later.
FILE_OUTLINES = Table(
    name="file_outlines",
    schema="shop_id BIGINT, file_id BIGINT, line_no BIGINT, kind STRING, record_id BIGINT, sku STRING, price STRING",
)

HOURLY_COUNTS = CounterTable(
    name="hourly_counts",
    schema="""shop_id BIGINT, hour_start TIMESTAMP, line_count BIGINT, byte_count BIGINT, broken_count BIGINT,
        product_count BIGINT""",
    key=["shop_id", "hour_start"],
)
COUNTED_LINES = Table(
    name="counted_lines",
    schema="shop_id BIGINT, file_id BIGINT, word_no BIGINT, bitmap BIGINT",
)


def _stage_batch(lines: DataFrame) -> tuple[DataFrame, Column]:
    """Stage a batch's decoded lines and return them with a ``file_id`` range filter that prunes finished exports."""
    staged, (min_file_id, max_file_id) = stage_with_metrics(
        lines, "batch_lines", "min(file_id)", "max(file_id)"
    )
    return staged, F.col("file_id").between(min_file_id, max_file_id)


def stage_variants(batch: DataFrame, store: Store) -> Loads:
    """Assign owners to a batch's lines and update the affected staged variants.

    A line can only affect lines between the preceding and following Product lines. Ownership is therefore recomputed
    only for blocks with new lines and the products that overlap them, however far apart those blocks are in a file.
    New lines never delete a variant, so every change is an upsert. Only changed variants are written.
    """
    decoded = decode(batch, PRODUCTS, {VARIANT: ["sku", "price"]})
    lines, file_range_filter = _stage_batch(
        decoded.where(
            f"kind IS NULL OR {is_of_kind([PRODUCT, VARIANT, PRESENTMENT_PRICE])}"
        ).selectExpr(
            *LINE_KEY,
            "kind",
            "record_id",
            "variant.*",
            "reason",
            "IF(kind IS NULL, line_text, NULL) AS line_text",
        )
    )
    stored_lines = FILE_OUTLINES.read(store).where(file_range_filter)
    valid_lines = lines.where("kind IS NOT NULL").drop("reason", "line_text")
    new_lines = stage(
        find_new_rows(
            valid_lines,
            stored_lines.join(valid_lines, list(LINE_KEY), "left_semi"),
            LINE_KEY,
        ),
        "new_lines",
    )
    variants = (
        assign_owners_by_position(
            new_lines.unionByName(get_context_lines(new_lines, stored_lines)), PRODUCTS
        )
        .where("variant_id IS NOT NULL")
        .groupBy("variant_line", *FILE_KEY, "variant_id", "product_id")
        .agg(
            *exprs(
                "max(sku) AS sku",
                "max(price) AS price",
                "count(*) - 1 AS presentment_count",
            )
        )
        .withColumnRenamed("variant_line", "line_no")
    )
    quarantined = to_quarantine_rows(lines, PRODUCTS.table)
    changed_variants = _find_changed_variants(stage(variants, "placed_variants"), store)
    return [
        (STAGED_VARIANTS, changed_variants),
        (FILE_OUTLINES, new_lines),
        (QUARANTINED_LINES, quarantined),
    ]


def get_context_lines(new_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Return the ``stored_lines`` in blocks that contain ``new_lines``, plus those of products overlapping the blocks.

    Products are identified by line number. A block's ``head`` is the product carried over from earlier blocks, and
    its ``tail`` is the product still open at the end of the block.
    """
    block_key = [*FILE_KEY, "block"]
    stored_with_block = with_block(stored_lines)
    product_start_expr = f"IF(kind = '{PRODUCT.name}', line_no, NULL) AS opens"
    markers = stored_with_block.selectExpr(
        *block_key, product_start_expr, "false AS is_new"
    )
    agg_exprs = exprs(
        "min(opens) AS first_product",
        "max(opens) AS last_product",
        "bool_or(is_new) AS touched",
    )
    blocks = (
        markers.union(with_block(new_lines).selectExpr(*block_key, "NULL", "true"))
        .groupBy(*block_key)
        .agg(*agg_exprs)
    )

    file_window = f"PARTITION BY {', '.join(FILE_KEY)} ORDER BY block"
    min_long = f"{-(2**63)}L"
    flagged_blocks = (
        blocks.selectExpr(
            "*", f"coalesce(max(last_product) OVER ({file_window}), {min_long}) AS tail"
        )
        .selectExpr("*", f"lag(tail, 1, {min_long}) OVER ({file_window}) AS head")
        .selectExpr(
            "*",
            f"max(IF(touched, tail, NULL)) OVER ({file_window}) AS touched_tail",
            f"min(IF(touched, head, NULL)) OVER ({file_window} DESC) AS touched_head",
        )
        .selectExpr(
            "*",
            "head IN (touched_tail, touched_head) AS needs_head",
            "tail = touched_head AS needs_tail",
        )
    )
    affected_blocks = stage(
        flagged_blocks.where("touched OR needs_head OR needs_tail"), "touched_blocks"
    )
    in_head = "coalesce(line_no < first_product, true)"
    in_tail = "line_no >= last_product"
    candidates = join_lookup(stored_with_block, affected_blocks, block_key, "inner")
    return candidates.where(
        f"touched OR needs_head AND {in_head} OR needs_tail AND {in_tail}"
    ).select(*stored_lines.columns)


def _find_changed_variants(variants: DataFrame, store: Store) -> DataFrame:
    """Return variants that are new, precede the stored row in file order, or have changed at the same position."""
    position = "struct(file_id, line_no)"
    values = "struct(product_id, presentment_count)"
    stored = STAGED_VARIANTS.read(store, keys=variants.select(*VARIANT_KEY)).selectExpr(
        *VARIANT_KEY, f"{position} AS stored_place", f"{values} AS stored_reading"
    )
    is_changed = f"{position} < stored_place OR {position} = stored_place AND {values} != stored_reading"
    return join_lookup(variants, stored, VARIANT_KEY).where(
        f"stored_place IS NULL OR {is_changed}"
    )


def count_lines(batch: DataFrame, store: Store) -> Loads:
    """Add a batch's lines to the hourly counts, skipping lines that were already counted.

    Duplicates can arrive at any time, so the deduplication state must cover every line. Bitmaps need one bit per
    line, whereas a stateful ``dropDuplicates`` would store a row for each.
    """
    line_metrics = decode(batch, PRODUCTS, {}).selectExpr(
        *LINE_KEY,
        f"{truncate_to_utc_hour('received_at')} AS hour_start",
        "line_bytes",
        "reason IS NOT NULL AS is_broken",
        f"kind <=> '{PRODUCT.name}' AS is_product",
    )
    lines, file_range_filter = _stage_batch(line_metrics.distinct())
    new_lines = exclude_seen_lines(
        lines, COUNTED_LINES.read(store).where(file_range_filter), FILE_KEY
    )
    counts = new_lines.groupBy(*HOURLY_COUNTS.key).agg(
        *exprs(
            "count(*) AS line_count",
            "sum(line_bytes) AS byte_count",
            "count_if(is_broken) AS broken_count",
            "count_if(is_product) AS product_count",
        )
    )
    return [
        (HOURLY_COUNTS, counts),
        (COUNTED_LINES, build_line_bitmaps(lines, FILE_KEY)),
    ]


VARIANT_STAGING = StreamJob(PRODUCTS.table, "received_at", stage_variants)
INGEST_MONITOR = StreamJob(PRODUCTS.table, "received_at", count_lines)


def stream_variant_staging(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Stage variants from incoming product files, reassigning their owners when late lines arrive."""
    return STAGED_VARIANTS.read(
        VARIANT_STAGING.replay(spark, data_dir, out_dir, batches)
    )


def stream_ingest_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, batches: int = 3
) -> DataFrame:
    """Monitor product file ingestion by counting lines, bytes, malformed lines and products per shop and UTC hour."""
    return HOURLY_COUNTS.read(INGEST_MONITOR.replay(spark, data_dir, out_dir, batches))
