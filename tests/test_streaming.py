"""The streams under late rows, repeats and stops."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedloom.files import SharedPath
from feedloom.sinks.quarantine import QUARANTINED_LINES
from feedloom.sinks.store import Store
from feedloom.streaming import categories, lines, polls, prices, pulls
from tests.support import (
    NOON,
    collect_multiset,
    category_node,
    run_expected_sql,
    make_export_rows,
    fetch,
    make_df,
    gid,
    presentment,
    product,
    variant,
    write_table,
)

STREAMS = {
    "stream_variant_staging": (lines.VARIANT_STAGING, lines.STAGED_VARIANTS.read),
    "stream_ingest_monitor": (lines.INGEST_MONITOR, lines.HOURLY_COUNTS.read),
    "stream_current_products": (pulls.PRODUCT_STATES, pulls.CURRENT_PRODUCTS.read),
    "stream_stock_changes": (pulls.STOCK_CHANGES, pulls.read_stock_changes),
    "stream_market_prices": (
        prices.MARKET_PRICES,
        lambda store: prices.LATEST_PRICES.read(store).drop("line_no"),
    ),
    "stream_export_status": (polls.EXPORT_STATUS, polls.EXPORT_STATES.read),
}


@pytest.fixture
def deliver(cramped, tmp_path_factory, out_dir):
    """Let rows arrive as one more file, and start the job afresh to take them in."""
    incoming = tmp_path_factory.mktemp("incoming")

    def run(job, rows: list[dict]) -> Store:
        write_table(
            incoming / f"{len(list(incoming.iterdir()))}.parquet", job.source, rows
        )
        store = Store(cramped, out_dir)
        job.start(store, str(incoming), files_per_batch=1).awaitTermination()
        return store

    return run


@pytest.mark.parametrize("name", STREAMS)
def test_the_table_is_current_after_each_batch_in_any_order(
    deliver, make_data, messy_dir, name
):
    job, read = STREAMS[name]
    rows = pq.read_table(f"{messy_dir}/{job.source}.parquet").to_pylist()
    arrived = []
    for batch in (rows[::2], rows[1::2][:3], rows[1::2]):
        arrived += batch
        assert (
            collect_multiset(read(deliver(job, batch)))
            == run_expected_sql(name, make_data(**{job.source: arrived}))[1]
        )


def test_late_lines_correct_the_staged_variants(deliver):
    def staged(lines_by_number: dict[int, dict]) -> list:
        rows = [
            row
            for number, line in lines_by_number.items()
            for row in make_export_rows(line, first_line=number)
        ]
        table = lines.STAGED_VARIANTS.read(deliver(lines.VARIANT_STAGING, rows))
        return sorted(
            table.select(
                "variant_id", "product_id", "line_no", "presentment_count"
            ).collect()
        )

    arrived = {
        2: variant(9),
        10: product(1),
        20: variant(1),
        30: presentment(1),
        40: variant(2),
    }
    arrived |= {50: product(2), 60: variant(9)}
    assert staged(arrived) == [(1, 1, 20, 1), (2, 1, 40, 0), (9, 2, 60, 0)]
    assert staged({25: product(3)}) == [(1, 1, 20, 0), (2, 3, 40, 0), (9, 2, 60, 0)]
    assert staged({1: product(4), 45: presentment(2)}) == [
        (1, 1, 20, 0),
        (2, 3, 40, 1),
        (9, 4, 2, 0),
    ]


def test_repeated_and_late_lines_write_only_what_they_change(deliver):
    rows = make_export_rows(
        *(
            line
            for n in range(1, 51)
            for line in (product(n), variant(n), presentment(n))
        )
    )
    deliver(lines.VARIANT_STAGING, rows[:2] + rows[3:-1])
    store = deliver(lines.VARIANT_STAGING, [rows[2], rows[40], rows[100], rows[-1]])
    written = store.latest(lines.STAGED_VARIANTS.name).select(
        "variant_id", "presentment_count"
    )
    assert sorted(written.collect()) == [(1, 1), (50, 1)]


def test_late_lines_bring_back_only_the_products_around_them(cramped):
    known = (
        cramped.range(-6, 1000)
        .where("id NOT IN (-1, 25, 509, 995)")
        .selectExpr(
            "1L AS shop_id",
            "1L AS file_id",
            "id AS line_no",
            "IF(id % 10 = 0, 'Product', 'ProductVariant') AS kind",
        )
    )
    late = make_df(
        cramped,
        [(1, 1, n) for n in (-1, 25, 509, 995)],
        "shop_id BIGINT, file_id BIGINT, line_no BIGINT",
    )
    around = {row.line_no for row in lines.get_context_lines(late, known).collect()}
    assert around == {
        *range(-6, 10),
        *range(20, 30),
        *range(500, 520),
        *range(990, 1000),
    } - {-1, 25, 509, 995}


def test_a_rerun_takes_in_the_rows_that_the_table_has_gained(spark, make_data, out_dir):
    for fetches in ([fetch(1)], [fetch(1), fetch(2, product_id=2)]):
        result = pulls.stream_current_products(
            spark, make_data(paged_products=fetches), out_dir
        )
        assert sorted(row.fetch_id for row in result.collect()) == [
            row["fetch_id"] for row in fetches
        ]


def test_a_late_observation_withdraws_a_change(deliver):
    def seen(hour: int, quantity: int) -> dict:
        stock = {
            "inventory_management": "platform",
            "inventory_policy": "deny",
            "inventory_quantity": quantity,
        }
        return fetch(hour, {"id": 1, **stock}, updated_at=NOON.replace(hour=hour))

    def changes(*fetches: dict) -> list:
        table = pulls.read_stock_changes(deliver(pulls.STOCK_CHANGES, list(fetches)))
        return table.select("fetch_id", "change_type").collect()

    assert changes(seen(1, 5), seen(3, 0)) == [(3, "sold_out")]
    assert changes(seen(2, 0)) == [(2, "sold_out")]


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    "job",
    [lines.stream_ingest_monitor, polls.stream_export_status],
    ids=lambda job: job.__name__,
)
def test_a_stop_inside_a_batch_loses_and_doubles_nothing(
    spark, messy_dir, out_dir, monkeypatch, job, after_publishing
):
    rename = SharedPath.rename_to

    def stop_in_second_batch(marker: SharedPath, target: str) -> None:
        stops = "batch-1" in marker.read_text()
        if after_publishing or not stops:
            rename(marker, target)
        if stops:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(SharedPath, "rename_to", stop_in_second_batch)
        job(spark, messy_dir, out_dir)
    assert (
        collect_multiset(job(spark, messy_dir, out_dir))
        == run_expected_sql(job.__name__, messy_dir)[1]
    )
    labels = [release.label for release in Store(spark, out_dir).releases()]
    assert labels == ["batch-0", "batch-1", "batch-2"]


def test_unusable_lines_are_quarantined_once(deliver):
    rows = make_export_rows(variant(1), "[]", {"id": "no-number"}, {})
    deliver(prices.MARKET_PRICES, rows)
    rejects = QUARANTINED_LINES.read(deliver(prices.MARKET_PRICES, rows)).select(
        "line_no", "reason"
    )
    assert sorted(rejects.collect()) == [(2, "bad_json"), (3, "bad_id"), (4, "no_id")]


def test_nodes_without_a_variant_are_set_aside(spark, make_data, out_dir):
    gids = [gid("ProductVariant", 2), gid("ProductVariant", 3), None]
    nodes = [category_node(number, text) for number, text in enumerate(gids)]
    data_dir = make_data(
        category_nodes=nodes, product_lines=make_export_rows(product(1), variant(2))
    )
    assert [
        row.node_id
        for row in categories.stream_category_feed(spark, data_dir, out_dir).collect()
    ] == [0]
    assert sorted(
        row.node_id
        for row in categories.UNMATCHED_NODES.read(Store(spark, out_dir)).collect()
    ) == [1, 2]
