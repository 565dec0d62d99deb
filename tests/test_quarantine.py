"""Tests that the quarantine captures every rejected line and rereads raw data only where needed."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from feedloom.sinks.quarantine import write_quarantine
from feedloom.sinks.store import Store
from feedloom.sources.exports import load_export
from feedloom.sources.formats import PRODUCTS
from feedloom.sources.tables import read_table
from tests.meter import metered
from tests.support import (
    collect_multiset,
    make_export_rows,
    presentment,
    product,
    variant,
)

# Synthetic JSON line, intentionally truncated.
TRUNCATED_LINE = '{"id": "gid://platform/Prod'
FILE_COUNT, FILE_LINES = 20, 200
BAD_JSON_REJECTS = [
    (file_id, FILE_LINES, "bad_json") for file_id in range(1, FILE_COUNT + 1)
]


@pytest.fixture
def load(spark, make_data):
    """Return a loader for test files (one row group each) that start with ``leading_lines_by_file`` and end in a truncated line."""

    def load_test_export(leading_lines_by_file):
        lines = []
        for file_id in range(1, FILE_COUNT + 1):
            leading_lines = leading_lines_by_file.get(file_id, [])
            lines += make_export_rows(
                *leading_lines,
                *map(product, range(1, FILE_LINES - len(leading_lines))),
                TRUNCATED_LINE,
                file_id=file_id,
            )
        data_dir = make_data(product_lines=lines)
        path = f"{data_dir}/product_lines.parquet"
        pq.write_table(pq.read_table(path), path, row_group_size=FILE_LINES)
        line_texts = {
            (line["file_id"], line["line_no"]): line["line_text"] for line in lines
        }
        return (
            load_export(
                read_table(spark, data_dir, "product_lines"), PRODUCTS, {}, audited=True
            ),
            line_texts,
        )

    return load_test_export


def collect_quarantined_rows(spark, export) -> Counter:
    with Store(spark, None).publish("quarantine") as release:
        return collect_multiset(
            write_quarantine(release, [export]).select(
                "file_id", "line_no", "reason", "line_text"
            )
        )


def with_line_texts(rejects, line_texts) -> Counter:
    return Counter((*reject, line_texts[reject[:2]]) for reject in rejects)


def test_export_without_orphans_is_not_reread(spark, load):
    export, line_texts = load({})
    assert collect_quarantined_rows(
        spark, replace(export, raw=None)
    ) == with_line_texts(BAD_JSON_REJECTS, line_texts)


def test_rereads_only_files_with_orphans_and_falls_back_to_full_scan_above_limit(
    spark, load, monkeypatch
):
    export, line_texts = load(
        {3: [variant(1), variant(2)], 17: [product(900), presentment(5)]}
    )
    expected = with_line_texts(
        [*BAD_JSON_REJECTS, (3, 1, "orphan"), (3, 2, "orphan"), (17, 2, "orphan")],
        line_texts,
    )

    with metered(spark) as pruned_metrics:
        assert collect_quarantined_rows(spark, export) == expected
    monkeypatch.setattr("feedloom.sinks.quarantine._MOST_NAMED_FILES", 1)
    with metered(spark) as full_scan_metrics:
        assert collect_quarantined_rows(spark, export) == expected
    assert (
        full_scan_metrics.totals["rows_read"] - pruned_metrics.totals["rows_read"]
        == (FILE_COUNT - 2) * FILE_LINES
    )
