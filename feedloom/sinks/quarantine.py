"""Quarantine table for lines that could not be loaded, so a bad line never fails a job."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row

from feedloom.functions.sql import exprs
from feedloom.operators.keyed import empty_table, union_all
from feedloom.sinks.store import Release
from feedloom.sinks.tables import KeyedTable
from feedloom.sources.exports import FILE_KEY, LINE_KEY, Export
from feedloom.workspace import stage

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = """source_table STRING, shop_id BIGINT, file_id BIGINT, line_no BIGINT, reason STRING,
    line_bytes BIGINT, line_text STRING"""

# Batch jobs write a full quarantine with every release. Streaming jobs add to this table instead.
QUARANTINED_LINES = KeyedTable(
    name="quarantined_lines", schema=QUARANTINE_SCHEMA, key=LINE_KEY
)

# Maximum number of files with orphans to list in a pushdown filter. Beyond this, all files are scanned.
_MOST_NAMED_FILES = 4096


def to_quarantine_rows(lines: DataFrame, source_table: str) -> DataFrame:
    """Convert the ``lines`` that have a rejection ``reason`` to the quarantine schema."""
    size_expr = "CAST(octet_length(line_text) AS BIGINT) AS line_bytes"
    rejected = lines.where("reason IS NOT NULL")
    return rejected.selectExpr(
        f"'{source_table}' AS source_table", *LINE_KEY, "reason", size_expr, "line_text"
    )


def write_quarantine(release: Release, exports: Sequence[Export]) -> DataFrame:
    """Quarantine the malformed and orphan lines of audited ``exports``, with their reason and full text.

    Malformed lines retain their text during decoding. Orphans are only detected later, so their text is fetched from
    the raw lines of the affected files. Exports without orphans are not read again.
    """
    parts = [
        empty_table(release.store.spark, QUARANTINE_SCHEMA),
        *map(_find_malformed_lines, exports),
        *_find_orphans(exports),
    ]
    return release.write(QUARANTINE, union_all(parts).distinct())


def _find_malformed_lines(export: Export) -> DataFrame:
    malformed = export.lines.where("reason != 'orphan'").selectExpr(
        *LINE_KEY, "reason", "broken_text AS line_text"
    )
    return to_quarantine_rows(malformed, export.format.table)


def _find_orphans(exports: Sequence[Export]) -> Iterator[DataFrame]:
    """Yield orphan lines per export. Staging their keys lets Spark see their small size and not shuffle raw text."""
    exports = [
        export for export in exports if any(kind.owners for kind in export.format.kinds)
    ]
    if not exports:
        return
    tagged = [
        export.lines.selectExpr(f"{n} AS export_no", *LINE_KEY, "reason")
        for n, export in enumerate(exports)
    ]
    orphan_keys = stage(
        union_all(tagged).where("reason = 'orphan'").hint("rebalance"), "orphans"
    )
    last_lines = orphan_keys.groupBy("export_no", *FILE_KEY).agg(
        *exprs("max(line_no) AS last_line")
    )
    files = last_lines.limit(_MOST_NAMED_FILES + 1).collect()
    for export_no, export in enumerate(exports):
        if len(files) > _MOST_NAMED_FILES:
            raw = export.raw
        elif export_files := [file for file in files if file.export_no == export_no]:
            raw = export.raw.where(_file_pruning_condition(export_files))
        else:
            continue
        yield to_quarantine_rows(
            raw.join(orphan_keys.where(f"export_no = {export_no}"), list(LINE_KEY)),
            export.format.table,
        )


def _file_pruning_condition(files: Sequence[Row]) -> str:
    """Build a filter from single-column predicates so the scan can prune partitions and row groups."""
    ids = {
        column: sorted({file[column] for file in files} - {None})
        for column in (*FILE_KEY, "last_line")
    }
    if not all(ids.values()):
        return "false"
    predicates = [
        f"{column} IN ({', '.join(f'{value}L' for value in ids[column])})"
        for column in FILE_KEY
    ]
    return " AND ".join([*predicates, f"line_no <= {ids['last_line'][-1]}L"])
