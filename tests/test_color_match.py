"""Tests for matching colors to alt text: the substring index alone, and in feeds for products with many images."""

import random
from collections import Counter

import pytest

from feedloom import tuning
from feedloom.jobs.feeds import full_catalog_feed
from feedloom.jobs.fields import color_picture_coverage, variant_images
from feedloom.operators.substrings import substring_join
from feedloom.plans.export import export_feeds
from feedloom.plans.settings import FeedSettings
from tests.meter import metered
from tests.support import (
    collect_multiset,
    run_expected_sql,
    make_export_rows,
    make_df,
    product,
    record,
    variant,
)


def make_image(image_id: int, alt_text: str | None) -> dict:
    return record(
        "MediaImage",
        image_id,
        preview={"image": {"url": f"{image_id}.jpg", "altText": alt_text}},
    )


def make_color_variant(variant_id: int, color: str) -> dict:
    return variant(variant_id, selectedOptions=[{"name": "Color", "value": color}])


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(0)

    def random_text(length: int) -> str:
        return "".join(rng.choices("ab é😀", k=length))

    texts = [(n % 3, random_text(n % 50), n) for n in range(300)] + [
        (0, None, 0),
        (1, random_text(200_000), 0),
        (9, "ab", 0),
    ]
    substrings = [(key, text[3 : 3 + n % 45]) for key, text, n in texts[:300]]
    needles = [
        *substrings,
        *((key, substring + "a") for key, substring in substrings),
        (0, None),
        (1, "unseen"),
        (8, ""),
    ]
    texts += texts[:20]
    input_dfs = make_df(spark, texts, "key INT, text STRING, n INT"), make_df(
        spark, needles, "key INT, needle STRING"
    )
    matches_df = substring_join(*input_dfs, ["key"])
    pairs = (
        (row, needle) for row in texts for key, needle in set(needles) if key == row[0]
    )
    assert collect_multiset(matches_df) == Counter(
        (*row, needle)
        for row, needle in pairs
        if None not in (row[1], needle) and needle in row[1]
    )


@pytest.mark.parametrize(
    ("job", "scanned"),
    [(variant_images, 0), (variant_images, 2), (full_catalog_feed, 1)],
)
def test_results_are_independent_of_image_scan_limit(spark, messy_dir, job, scanned):
    session = spark.newSession()
    session.conf.set(tuning.SCANNED_IMAGES, scanned)
    assert (
        collect_multiset(job(session, messy_dir))
        == run_expected_sql(job.__name__, messy_dir)[1]
    )


def test_feed_shuffle_scales_linearly_with_product_size(spark, make_data):
    session, shuffle_bytes = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings = FeedSettings(
        fields=("additional_variant_image_link",), include_presentment_prices=False
    )
    for ids in (range(1, 2001), range(1, 8001)):
        images = [make_image(n, f"Boot in SHADE {n}.") for n in ids]
        lines = make_export_rows(
            product(1), *images, *(make_color_variant(n, f"Shade {n}.") for n in ids)
        )
        with metered(session) as metrics:
            feed_df = export_feeds(
                session, make_data(product_lines=lines), settings
            ).select("id", *settings.fields)
        assert collect_multiset(feed_df) == Counter(
            (1, str(n), f"{n}.jpg") for n in ids
        )
        shuffle_bytes.append(metrics.totals["bytes_shuffled"])
    assert shuffle_bytes[1] < 5 * shuffle_bytes[0]


def test_color_coverage_matches_expected_counts(spark, make_data):
    boot = [
        product(1),
        make_image(1, "RED boot"),
        make_image(2, "red sole"),
        make_color_variant(1, "Red"),
        make_color_variant(2, " red"),
    ]
    coat = [
        product(2),
        make_image(3, "layered"),
        make_image(4, None),
        make_color_variant(3, "Blue"),
        make_color_variant(4, ""),
    ]
    lines = make_export_rows(*boot, *coat, product(3), make_color_variant(5, "red"))
    coverage_df = color_picture_coverage(spark, make_data(product_lines=lines))
    assert sorted(coverage_df.collect()) == [
        (1, "blue", 1, 1, 0, 0, 0),
        (1, "red", 3, 2, 1, 2, 1),
    ]


def test_inventory_variants_match_indexed_images_without_joining_feed_twice(
    spark, make_data
):
    session = spark.newSession()
    ids = range(1, 501)
    shuffle_bytes = []
    # The few matched URLs are broadcast, so only repeating the feed join would reshuffle the large variant rows.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    random_bytes = random.Random(0).randbytes
    large_variants = [
        make_color_variant(n, "Red") | {"sku": random_bytes(2000).hex()} for n in ids
    ]
    # Inventory assigns the variants to the product with images and includes one missing from the product export.
    data_dir = make_data(
        product_lines=make_export_rows(
            product(1),
            make_image(1, "red"),
            make_image(2, "blue"),
            product(2),
            *large_variants,
        ),
        inventory_lines=make_export_rows(
            *(variant(n, product={"id": product(1)["id"]}) for n in (*ids, 999))
        ),
    )
    settings = FeedSettings(
        ("products", "inventory_item"), fields=("sku", "additional_variant_image_link")
    )
    for scan_limit in (128, 0):
        session.conf.set(tuning.SCANNED_IMAGES, scan_limit)
        with metered(session) as metrics:
            feed_df = export_feeds(session, data_dir, settings).select(
                "id", "additional_variant_image_link"
            )
        assert collect_multiset(feed_df) == Counter(
            [*((1, str(n), "1.jpg") for n in ids), (1, "999", "1.jpg,2.jpg")]
        )
        shuffle_bytes.append(metrics.totals["bytes_shuffled"])
    assert shuffle_bytes[1] - shuffle_bytes[0] < 1000 * len(ids)
