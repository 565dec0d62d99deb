"""Strict export validation: one corrupt file in a requested module aborts the shop's entire feed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import exprs, struct
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import find_new_rows
from feedloom.sinks.store import Release
from feedloom.sinks.tables import ShopTable
from feedloom.sources.exports import Export
from feedloom.sources.verdicts import MODULE_OF_FILE, check_integrity
from feedloom.workspace import run_concurrently, stage

# Outcome of each shop's latest strict export: exported, or aborted at its first corrupt file.
STRICT_OUTCOMES = ShopTable(
    name="strict_outcomes",
    schema="""shop_id BIGINT, request_id BIGINT, outcome STRING, file_count BIGINT, refused_files BIGINT,
        fault_module STRING, fault_file_id BIGINT, fault_line_no BIGINT, fault_reason STRING,
        error_code STRING, message STRING""",
    id_column="outcome",
)
# All files rejected by each shop's latest strict export.
DAMAGED_FILES = ShopTable(
    name="damaged_files",
    schema="""shop_id BIGINT, module STRING, file_id BIGINT, line_count BIGINT, fault_count BIGINT,
        first_fault_line BIGINT, first_reason STRING""",
    id_column="file_id",
)


def undamaged_shops(
    release: Release, shops: DataFrame, exports: Sequence[Export]
) -> DataFrame:
    """Return the ``shops`` eligible for a feed given their ``settings``, and record strict outcomes in ``release``.

    Validation reuses the ``exports`` already loaded for the feed, so no line is parsed twice.
    """
    spark = release.store.spark
    strict_shops = shops.where("settings.strict")
    file_checks = check_integrity(spark, exports).selectExpr(
        "*", f"{MODULE_OF_FILE} AS module"
    )
    files = join_lookup(
        file_checks,
        strict_shops.select("shop_id", "settings.modules"),
        SHOP_KEY,
        "inner",
    )
    files = stage(files, "file_verdicts")
    fault = struct(
        fault_module="module", fault_file_id="file_id", fault_line_no="first_fault_line"
    )
    file_order = "struct(array_position(modules, module), file_id)"
    totals = files.groupBy(*SHOP_KEY).agg(
        *exprs(
            "count(*) AS file_count",
            "count_if(NOT accepted) AS refused_files",
            f"min_by({fault}, {file_order}) FILTER (WHERE NOT accepted) AS fault",
            f"min_by(first_reason, {file_order}) FILTER (WHERE NOT accepted) AS fault_reason",
        )
    )
    stats = (
        strict_shops.join(totals, SHOP_KEY, "left")
        .fillna(0, ["file_count", "refused_files"])
        .select("*", "fault.*")
    )
    outcomes = stats.selectExpr(
        "* EXCEPT (settings, fault)",
        "IF(refused_files = 0, 'exported', 'aborted') AS outcome",
        "IF(refused_files = 0, NULL, 'damaged_export') AS error_code",
        """concat('File ', fault_file_id, ' of the module ', fault_module, ' is damaged at line ', fault_line_no,
            ': ', fault_reason) AS message""",
    )
    outcomes = stage(outcomes, "strict_outcomes")
    report_writes = [
        partial(STRICT_OUTCOMES.replace, release, outcomes, outcomes),
        partial(DAMAGED_FILES.replace, release, files.where("NOT accepted"), outcomes),
    ]
    eligible_shops = find_new_rows(
        shops, outcomes.where("outcome = 'aborted'").select(*SHOP_KEY), SHOP_KEY
    )
    return run_concurrently(
        spark, [partial(stage, eligible_shops, "undamaged_shops"), *report_writes]
    )[0]
