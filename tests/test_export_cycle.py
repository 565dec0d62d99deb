"""Tests for publishing when export files are corrupt, incomplete or superseded. The corrupt lines are synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.cli import main
from feedloom.jobs.merging import merged_catalog
from feedloom.jobs.requests import requested_exports, strict_requested_exports
from feedloom.plans.settings import Scope
from feedloom.plans.strictness import DAMAGED_FILES
from feedloom.sinks.quarantine import QUARANTINED_LINES
from feedloom.sinks.store import Store
from feedloom.streaming import releases
from tests.meter import metered
from tests.support import (
    NOON,
    REQUIRED_OPTIONS,
    make_export_rows,
    find_feed_files,
    read_feed_texts,
    fetch,
    gid,
    pairs,
    parse_csv,
    product,
    record,
    variant,
    write_table,
)


def request(request_id: int, shop_id: int, **options: str) -> dict:
    return {
        "request_id": request_id,
        "shop_id": shop_id,
        "requested_at": NOON,
        "connection_info": pairs(
            **REQUIRED_OPTIONS, include_presentment_prices="0", **options
        ),
        "product_filters": pairs(fields="id"),
    }


def test_corrupt_files_abort_only_affected_strict_exports(spark, make_data, out_dir):
    tables = {
        "product_lines": [
            *make_export_rows(product(1), shop_id=1, file_id=1),
            *make_export_rows(product(2), "{", "", shop_id=1, file_id=2),
            *make_export_rows(product(3), shop_id=2, file_id=3),
        ],
        "metafield_lines": [
            *make_export_rows(record("Metafield", 1), file_id=9),
            *make_export_rows("{", shop_id=2, file_id=8),
        ],
    }
    requested_exports(
        spark, make_data(**tables, export_requests=[request(1, 1)]), out_dir
    )
    previous_files = find_feed_files(spark, out_dir)

    export_requests = [
        request(2, 1, data_types="meta,products"),
        request(3, 2),
        request(4, 3),
    ]
    data_dir = make_data(**tables, export_requests=export_requests)
    expected = [
        (1, 2, "meta,products", "aborted", 3, 2, None, "meta", 9, 1, "orphan"),
        (2, 3, "products", "exported", 1, 0, 1, None, None, None, None),
        (3, 4, "products", "exported", 0, 0, 0, None, None, None, None),
    ]
    assert (
        sorted(strict_requested_exports(spark, data_dir, out_dir).collect()) == expected
    )
    published_files = find_feed_files(spark, out_dir)
    assert published_files["1"] == previous_files["1"] and set(published_files) == {
        "1",
        "2",
        "3",
    }
    damaged_df = DAMAGED_FILES.read(Store(spark, out_dir)).select(
        "file_id", "first_fault_line", "first_reason"
    )
    assert sorted(damaged_df.collect()) == [(2, 2, "bad_json"), (9, 1, "orphan")]

    assert (
        sorted(strict_requested_exports(spark, data_dir, out_dir).collect()) == expected
    )
    assert find_feed_files(spark, out_dir) == published_files


def test_strict_mode_and_extra_fields_apply_per_request(
    spark, make_data, out_dir, monkeypatch
):
    scopes, original_per_shop = [], Scope.per_shop
    monkeypatch.setattr(
        Scope,
        "per_shop",
        lambda shops: scopes.append(original_per_shop(shops)) or scopes[-1],
    )
    boot = product(7, fit="slim", sole="flat")
    lines = [
        row
        for shop_id in (1, 2, 3)
        for row in make_export_rows(boot, "{", shop_id=shop_id, file_id=shop_id)
    ]
    export_requests = [
        request(1, 1, strict_export="yes"),
        request(2, 2, extra_parent_fields="fit,parent_admin_graphql_api_id"),
        request(3, 3, extra_parent_fields="sole"),
    ]
    result_df = requested_exports(
        spark, make_data(product_lines=lines, export_requests=export_requests), out_dir
    )
    assert sorted(result_df.select("shop_id", "row_count").collect()) == [
        (1, None),
        (2, 1),
        (3, 1),
    ]
    rows = {
        shop: parse_csv(text)[1]
        for shop, text in read_feed_texts(spark, out_dir).items()
    }
    assert rows == {"2": ["", "7", "slim", gid("Product", 7)], "3": ["", "7", "flat"]}
    assert scopes[0].needs.extra_fields == ("*", "id", "parent_admin_graphql_api_id")


def test_cli_strict_export_fails_on_corrupt_file(spark, make_data, out_dir, capsys):
    data_dir = make_data(
        product_lines=make_export_rows(product(1), "{"),
        shops=[{"shop_id": 1, "shop_name": "a-shop"}],
    )
    request_json = json.dumps({"connection_info": REQUIRED_OPTIONS})
    assert (
        main(
            [
                "export",
                "--data",
                data_dir,
                "--out",
                out_dir,
                "--request",
                request_json,
                "--strict",
            ]
        )
        == 3
    )
    captured = capsys.readouterr()
    message = "File 1 of the module products is damaged at line 2: bad_json"
    assert json.loads(captured.err) == {
        "shop_id": 1,
        "error_code": "damaged_export",
        "message": message,
    }
    assert not captured.out and not find_feed_files(spark, out_dir)


def test_files_are_held_released_corrected_and_retracted(
    spark, make_data, tmp_path, out_dir, monkeypatch
):
    input_dirs = {name: tmp_path / name for name in ("product_lines", "export_polls")}
    command = ["follow", "feed_release", "--data", make_data(), "--out", out_dir]
    command += [
        "--incoming",
        str(input_dirs["product_lines"]),
        "--polls",
        str(input_dirs["export_polls"]),
    ]

    def make_poll(minute: int, status: str) -> dict:
        file_metadata = {
            "shop_id": 1,
            "file_id": 1,
            "data_type": "products",
            "object_count": 3,
        }
        return file_metadata | {
            "polled_at": NOON + timedelta(minutes=minute),
            "status": status,
        }

    def run_stream(**new_rows: list[dict]) -> tuple[list, list]:
        for name, input_dir in input_dirs.items():
            input_dir.mkdir(exist_ok=True)
            if name in new_rows:
                write_table(
                    input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                    name,
                    new_rows[name],
                )
        main(command)
        store = Store(spark, out_dir)
        feed_rows = [
            tuple(row[:2])
            for text in read_feed_texts(spark, out_dir).values()
            for row in parse_csv(text)[1:]
        ]
        assert sorted(feed_rows) == sorted(
            releases.read_released_feeds(store).select("id", "item_group_id").collect()
        )
        return feed_rows, sorted(
            releases.held_files(store).select("file_id", "hold_reason").collect()
        )

    product_line, late_product_line, variant_line, corrupt_line = make_export_rows(
        product(1), product(2), variant(5), "{"
    )
    unpolled_lines = make_export_rows(product(9), file_id=2)
    first_result = run_stream(
        product_lines=[product_line, variant_line, variant_line, *unpolled_lines],
        export_polls=[make_poll(9, "COMPLETED")],
    )
    assert first_result == ([], [(1, "short"), (2, "not_polled")])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="write_export"
    ):
        patch.delattr(releases, "write_export")
        run_stream(product_lines=[corrupt_line])
    assert run_stream() == ([("5", "1")], [(2, "not_polled")])
    assert run_stream(product_lines=[late_product_line]) == (
        [("", "1"), ("5", "2")],
        [(2, "not_polled")],
    )
    assert run_stream(export_polls=[make_poll(8, "FAILED")]) == (
        [],
        [(1, "failed"), (2, "not_polled")],
    )
    assert QUARANTINED_LINES.read(Store(spark, out_dir)).select(
        "line_no", "reason"
    ).collect() == [(4, "bad_json")]


def test_incoming_lines_are_archived_without_extra_shuffle_or_copy(
    spark, make_data, out_dir
):
    random_bytes = random.Random(0).randbytes
    title_length = 4000
    lines = make_export_rows(
        *(
            product(n, title=random_bytes(title_length // 2).hex())
            for n in range(1, 1001)
        )
    )
    with metered(spark) as metrics:
        releases.stream_feed_release(
            spark, make_data(product_lines=lines), out_dir, batches=2
        )
    archived_df = releases.RECEIVED_LINES.read(Store(spark, out_dir)).orderBy("line_no")
    assert [row.line_text for row in archived_df.collect()] == [
        line["line_text"] for line in lines
    ]
    # Splitting the input into replay batches shuffles and writes the text once; archiving writes it once more.
    assert metrics.totals["bytes_shuffled"] < 1.5 * title_length * len(lines)
    assert 2 * len(lines) <= metrics.totals["rows_written"] < 2.1 * len(lines)


def test_merge_replaces_entire_product_with_latest_version(spark, make_data, out_dir):
    tracked = variant(10, inventoryItem={"tracked": True}, inventoryPolicy="DENY")
    tied = product(1, updatedAt="2024-03-01T12:00:00Z")
    older = product(2, updatedAt="2024-03-01T11:59:59Z")
    lines = make_export_rows(
        tied,
        tracked,
        variant(11),
        older,
        variant(20),
        product(3),
        variant(30),
        product(4),
    )
    paged_variants = [
        {"id": 21, "inventory_management": "NOT_MANAGED"},
        {"id": 22, "inventory_management": "Depot"},
    ]
    paged_products = [
        fetch(1, {"id": 19}),
        fetch(2, *paged_variants, product_id=2),
        fetch(3, product_id=3),
    ]
    columns = [
        "product_id",
        "variant_id",
        "source",
        "inventory_policy",
        "inventory_management",
    ]
    unchanged_rows = [
        (2, 21, "paged", None, ""),
        (2, 22, "paged", None, "depot"),
        (3, 0, "paged", None, None),
    ]
    unchanged_rows.append((4, 0, "bulk", None, None))

    merged_df = merged_catalog(
        spark,
        make_data(product_lines=lines, paged_products=paged_products * 2),
        out_dir,
    )
    bulk_rows = [(1, 10, "bulk", "deny", "platform"), (1, 11, "bulk", None, "")]
    assert sorted(merged_df.select(columns).collect()) == bulk_rows + unchanged_rows
    assert all(
        row.parent_admin_graphql_api_id == gid("Product", row.product_id)
        for row in merged_df.collect()
    )

    newer = fetch(4, {"id": 12}, updated_at=NOON + timedelta(seconds=1))
    merged_df = merged_catalog(
        spark, make_data(product_lines=lines[:3], paged_products=[newer]), out_dir
    )
    assert sorted(merged_df.select(columns).collect()) == [
        (1, 12, "paged", None, ""),
        *unchanged_rows,
    ]
