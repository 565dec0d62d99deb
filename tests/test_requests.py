"""Tests for processing requests from the request table and the CLI."""

import json
import random
from pathlib import Path

import pytest

from feedloom.cli import main
from feedloom.jobs.requests import access_log, request_dispatch, requested_exports
from feedloom.plans.filters import product_condition
from feedloom.plans.single_request import Request
from feedloom.sinks.store import Store
from feedloom.streaming.pulls import CURRENT_PRODUCTS
from tests.meter import metered
from tests.support import (
    NOON,
    REQUIRED_OPTIONS,
    SECRET,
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


def request(
    request_id: int, shop_id: int, fields: str = "price", **options: str
) -> dict:
    return {
        "request_id": request_id,
        "shop_id": shop_id,
        "requested_at": NOON,
        "output_compressed": options.pop("output_compressed", None),
        "connection_info": pairs(**REQUIRED_OPTIONS | options),
        "product_filters": pairs(fields=fields),
    }


def make_identical_exports(shops: range) -> dict[str, list[dict]]:
    """Build export rows with the same small catalog for each shop."""
    published_product = product(1, handle="boot", publishedAt="2024-01-01T00:00:00Z")
    inventory_levels = [
        record("InventoryLevel", n, location={"id": gid("Location", n)}) for n in (1, 2)
    ]
    exports = {
        "product_lines": [
            published_product,
            variant(2, price="5", compareAtPrice="9"),
            product(3),
        ],
        "metafield_lines": [
            product(1),
            record("Metafield", 1, key="fit", namespace="my-app"),
        ],
        "inventory_lines": [
            variant(2, product={"id": gid("Product", 1)}),
            *inventory_levels,
        ],
    }
    return {
        table: [
            row
            for shop in shops
            for row in make_export_rows(*lines, shop_id=shop, file_id=shop)
        ]
        for table, lines in exports.items()
    }


def contains_secret(directory: str) -> bool:
    return any(
        SECRET.encode() in path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    )


def test_each_shop_feed_matches_its_request_options(spark, make_data, out_dir):
    requests = [
        request(
            1,
            1,
            compare_price_override="0",
            include_presentment_prices="no",
            delimiter="|",
            tax_rates="US",
        ),
        request(
            2,
            2,
            data_types="meta,products",
            extra_parent_fields="handle",
            output_compressed="yes",
        ),
        request(
            3,
            3,
            data_types="meta",
            metafields_split_columns="1",
            use_metafield_namespaces="on",
        ),
        request(
            4,
            4,
            inventory_level="1",
            inventory_level_explode="1",
            use_gmc_transition_id="1",
        ),
        request(5, 5, data_types="inventory_level", delimiter=""),
        request(6, 1, protocol="ftp", oauth_token=""),
    ]
    tax_rates = [{"country_id": 1, "shop_id": 1, "code": "US", "tax": 0.00001}]
    data_dir = make_data(
        export_requests=requests,
        tax_countries=tax_rates,
        **make_identical_exports(range(1, 7)),
    )
    requested_exports(spark, data_dir, out_dir)

    feed_texts = read_feed_texts(spark, out_dir)
    tax_rates_json = '{"US":{"name":"","tax":0.00001,"provinces":[]}}'
    assert parse_csv(feed_texts.pop("1"), delimiter="|") == [
        ["id", "item_group_id", "price", "tax_rates"],
        ["2", "1", "5", tax_rates_json],
        ["", "3", "", tax_rates_json],
    ]
    assert parse_csv(feed_texts.pop("2"))[:2] == [
        [
            "id",
            "item_group_id",
            "product_meta",
            "variant_meta",
            "price",
            "handle",
            "presentment_prices",
        ],
        [
            "2",
            "1",
            '[{"key":"fit","value":null,"namespace":"my-app","description":""}]',
            "[]",
            "9",
            "boot",
            "[]",
        ],
    ]
    assert parse_csv(feed_texts.pop("3"))[0] == [
        "id",
        "item_group_id",
        "parent_meta_myapp_fit",
    ]
    header, *rows = parse_csv(feed_texts.pop("4"))
    location_rows = [dict(zip(header, row, strict=True)) for row in rows]
    assert [
        json.loads(row["inventory_level"])["location_id"] for row in location_rows
    ] == [2, 1]
    assert {(row["price"], row["gmc_transition_id"]) for row in location_rows} == {
        ("9", "platform_xxx_1_2")
    }
    assert feed_texts == {"5": '"id","item_group_id"\n'}

    assert [
        shop
        for shop, file in find_feed_files(spark, out_dir).items()
        if file.suffix == ".gz"
    ] == ["2"]
    rejected_requests = Store(spark, out_dir).latest("refused_requests").collect()
    assert rejected_requests == [
        (6, 1, "invalid_protocol", "protocol must be api; oauth_token is required")
    ]
    assert Store(spark, out_dir).latest("shops_without_country").collect() == [(4, 4)]
    assert not contains_secret(out_dir)


def test_rerun_processes_only_pending_requests(spark, make_data, out_dir):
    exports = make_identical_exports(range(1, 3))
    initial_requests = [request(1, 1), request(2, 2)]
    requested_exports(
        spark, make_data(export_requests=initial_requests, **exports), out_dir
    )
    files_before = find_feed_files(spark, out_dir)
    data_dir = make_data(
        export_requests=[*initial_requests, request(3, 2, "sku")], **exports
    )
    requested_exports(spark, data_dir, out_dir)
    files_after = find_feed_files(spark, out_dir)
    assert (
        files_after["1"] == files_before["1"] and files_after["2"] != files_before["2"]
    )

    result_df = requested_exports(spark, data_dir, out_dir)
    assert sorted(result_df.collect()) == [
        (1, 1, "products", "products", 2),
        (2, 3, "products", "products", 2),
    ]
    assert find_feed_files(spark, out_dir) == files_after


def test_access_log_deduplicates_requests(spark, make_data, out_dir):
    first = request(1, 1)
    second = request(2, 1) | {"requested_at": NOON.replace(month=2)}
    for requests in ([], [first, first], [first, second], [first, second]):
        access_log(spark, make_data(export_requests=requests), out_dir)
    files = Path(out_dir).glob("*/part-*")
    entries = [
        (file.parent.name, line)
        for file in files
        for line in file.read_text().splitlines()
    ]
    logged_requests = [
        (month, json.loads(line)["request_id"]) for month, line in entries
    ]
    assert sorted(logged_requests) == [
        ("log_month=2024_02", 2),
        ("log_month=2024_03", 1),
    ]
    assert not contains_secret(out_dir)


def test_access_log_excludes_uncommitted_output_from_interrupted_run(
    spark, make_data, out_dir
):
    uncommitted_dir = Path(
        out_dir, "_temporary", "0", "task_1_m_000000", "log_month=2024_03"
    )
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-00000-stopped.json").write_text('{"request_id":1}\n')
    access_log(spark, make_data(export_requests=[request(1, 1)]), out_dir)
    assert spark.read.json(out_dir).count() == 1


def test_error_lists_all_unknown_filters():
    with pytest.raises(ValueError, match="Vendor, colour"):
        product_condition({"colour": "red", "title": "Boot"}, {"Vendor": "x"})


SHOPS = [{"shop_id": 1, "shop_name": "another"}, {"shop_id": 2, "shop_name": "a-shop"}]


def make_request_json(request_type: str = "get", **options) -> str:
    return json.dumps(
        {
            "connection_info": REQUIRED_OPTIONS | options,
            "file_info": {"request_type": request_type},
        }
    )


def test_request_does_not_retain_secrets(spark):
    assert SECRET not in repr(vars(Request(spark, make_request_json(api_key=SECRET))))


def test_export_command(spark, make_data, out_dir, capsys):
    filters = json.dumps([{"filter": "fields", "value": "price,sale_price"}])
    request_json = make_request_json(
        product_filters=filters, include_presentment_prices=False, enclosure=""
    )
    path_args = [
        "--data",
        make_data(shops=SHOPS, **make_identical_exports(range(1, 3))),
        "--out",
        out_dir,
    ]
    assert (
        main(["export", *path_args, "--request", request_json, "--apply-filters"]) == 0
    )
    assert json.loads(capsys.readouterr().out)["row_count"] == 1
    assert read_feed_texts(spark, out_dir) == {
        "2": "id,item_group_id,price,sale_price\n2,1,9,5\n"
    }
    assert main(["feeds", "--out", out_dir]) == 0
    assert json.loads(capsys.readouterr().out)["folder"].endswith("shop_id=2")


@pytest.mark.parametrize(("flags", "shop_ids"), [([], [2]), (["--all-shops"], [1, 2])])
def test_list_request_returns_shop_summaries(
    make_data, out_dir, capsys, flags, shop_ids
):
    data_dir = make_data(shops=SHOPS, **make_identical_exports(range(1, 3)))
    assert (
        main(
            [
                "export",
                "--data",
                data_dir,
                "--out",
                out_dir,
                "--request",
                make_request_json("list"),
                *flags,
            ]
        )
        == 0
    )
    summaries = map(json.loads, capsys.readouterr().out.splitlines())
    assert sorted((shop["shop_id"], shop["product_count"]) for shop in summaries) == [
        (n, 2) for n in shop_ids
    ]


@pytest.mark.parametrize(
    ("asked", "code", "hint"),
    [
        (
            make_request_json(product_filters=[{"filter": "colour"}, {}]),
            "invalid_product_filters",
            "colour, <empty_filter_name>",
        ),
        (make_request_json(oauth_token=""), "invalid_token", "oauth_token"),
        (make_request_json()[:-1], "invalid_json", "JSON"),
        ("[]", "invalid_json", "JSON"),
        (make_request_json(shop_name="nobody"), "unknown_shop", "shop_name"),
        (make_request_json(use_gmc_transition_id=True), "no_country", "country"),
    ],
)
def test_invalid_request_is_rejected(
    spark, make_data, out_dir, capsys, asked, code, hint
):
    assert (
        main(
            [
                "export",
                "--data",
                make_data(shops=SHOPS),
                "--out",
                out_dir,
                "--request",
                asked,
            ]
        )
        == 2
    )
    error = json.loads(capsys.readouterr().err)
    assert (
        error["error_code"] == code
        and hint in error["message"]
        and SECRET not in error["message"]
    )
    assert not Store(spark, out_dir).releases() and not contains_secret(out_dir)
    assert len(list(Path(out_dir).glob("access_log/*/part-*"))) == (
        code != "invalid_json"
    )


def test_run_command_forwards_job_options(spark, make_data, out_dir):
    data_dir = make_data(
        product_lines=make_export_rows(product(1), *map(variant, range(1, 6)))
    )
    assert (
        main(
            [
                "run",
                "variant_pages",
                "--data",
                data_dir,
                "--page-size",
                "2",
                "--result",
                out_dir,
            ]
        )
        == 0
    )
    assert sorted(row.after_id for row in spark.read.parquet(out_dir).collect()) == [
        0,
        2,
        4,
    ]


def test_follow_command(spark, tmp_path_factory, out_dir):
    incoming_dir = tmp_path_factory.mktemp("incoming")
    write_table(incoming_dir / "pull.parquet", "paged_products", [fetch(1), fetch(2)])
    assert (
        main(
            [
                "follow",
                "current_products",
                "--incoming",
                str(incoming_dir),
                "--out",
                out_dir,
            ]
        )
        == 0
    )
    assert [
        row.fetch_id for row in CURRENT_PRODUCTS.read(Store(spark, out_dir)).collect()
    ] == [2]


def test_settings_are_shuffled_only_for_exported_requests(spark, make_data, out_dir):
    random_bytes = random.Random(0).randbytes
    payload_size = 10_000
    superseded_requests = [
        request(n, 1, translations_locale=random_bytes(payload_size // 2).hex())
        for n in range(200)
    ]
    data_dir = make_data(
        export_requests=[
            *superseded_requests,
            request(200, 1, "sku", include_presentment_prices="0"),
        ],
        product_lines=make_export_rows(product(1), variant(2, sku="boot")),
        shops=[{"shop_id": 1, "shop_name": REQUIRED_OPTIONS["shop_name"]}],
    )
    with metered(spark) as metrics:
        outcomes = dict(
            request_dispatch(spark, data_dir, out_dir)
            .select("request_id", "outcome")
            .collect()
        )
    assert outcomes == dict.fromkeys(range(200), "superseded") | {200: "exported"}
    assert parse_csv(read_feed_texts(spark, out_dir)["1"]) == [
        ["id", "item_group_id", "sku"],
        ["2", "1", "boot"],
    ]
    # Every request's options are shuffled once to write the access log.
    assert metrics.totals["bytes_shuffled"] < 1.5 * payload_size * len(
        superseded_requests
    )
