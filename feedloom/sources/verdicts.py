"""Integrity and completeness checks for export files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.sql import exprs, literal, lookup
from feedloom.operators.keyed import empty_table, union_all
from feedloom.sources import formats
from feedloom.sources.exports import FILE_KEY, LINE_KEY, Export
from feedloom.sources.line_sets import build_line_bitmaps

# Record kinds whose orphans are rejected by a strict load. Other orphans are silently dropped.
FATAL_ORPHANS = {
    formats.PRODUCTS: (formats.VARIANT, formats.MEDIA_IMAGE, formats.PUBLICATION),
    formats.METAFIELDS: (formats.VARIANT, formats.METAFIELD),
}

MODULE_OF_FILE = lookup(
    "source_table",
    {export.table: literal(export.data_type) for export in formats.CATALOG_FORMATS},
)


def check_integrity(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Return the line count, fault count, ``accepted`` flag and first fault of each file in the audited ``exports``."""

    def flag_faults(export: Export) -> DataFrame:
        is_fatal_kind = " OR ".join(
            f"kind = '{kind.name}'" for kind in FATAL_ORPHANS.get(export.format, ())
        )
        fault_expr = f"IF(reason != 'orphan' OR {is_fatal_kind or 'false'}, reason, NULL) AS fault"
        return export.lines.selectExpr(
            f"'{export.format.table}' AS source_table", *LINE_KEY, fault_expr
        )

    empty_df = empty_table(
        spark,
        "source_table STRING, shop_id BIGINT, file_id BIGINT, line_no BIGINT, fault STRING",
    )
    lines_by_file = union_all([empty_df, *map(flag_faults, exports)]).groupBy(
        "source_table", *FILE_KEY
    )
    return lines_by_file.agg(
        *exprs(
            "count(*) AS line_count",
            "count(fault) AS fault_count",
            "count(fault) = 0 AS accepted",
            "min(line_no) FILTER (WHERE fault IS NOT NULL) AS first_fault_line",
            "min_by(fault, line_no) FILTER (WHERE fault IS NOT NULL) AS first_reason",
        )
    )


def check_completeness(lines: DataFrame, polls: DataFrame) -> DataFrame:
    """Reconcile each file's distinct line count with the count reported in ``polls``.

    ``lines`` must have a ``data_type`` column.
    """
    join_keys = ["shop_id", "data_type", "file_id"]
    line_counts = (
        build_line_bitmaps(lines, join_keys)
        .groupBy(*join_keys)
        .agg(*exprs("sum(bit_count(bitmap)) AS lines_found"))
    )
    completion_expr = "min_by(struct(object_count), polled_at) FILTER (WHERE status = 'COMPLETED') AS completion"
    return line_counts.join(
        polls.groupBy(*join_keys).agg(*exprs(completion_expr)), join_keys, "full"
    ).selectExpr(
        *join_keys,
        "coalesce(lines_found, 0) AS lines_found",
        "completion.object_count AS lines_reported",
        """CASE
            WHEN completion IS NULL THEN 'not_completed'
            WHEN lines_found IS NULL THEN 'missing'
            WHEN completion.object_count IS NULL THEN 'unreported'
            WHEN lines_found < completion.object_count THEN 'short'
            WHEN lines_found > completion.object_count THEN 'long'
            ELSE 'complete' END AS verdict""",
    )
