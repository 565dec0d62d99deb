"""Resolve each request's shop and outcome, and log it. Batch and single requests share the same code path."""

import random

from pyspark.sql import DataFrame

from feedloom.files import SharedPath
from feedloom.functions.sql import exprs, literal, literals, lookup, or_no_items
from feedloom.functions.times import format_utc
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import find_new_rows
from feedloom.plans import requests
from feedloom.workspace import stage

ACCESS_LOG = "access_log"

# Error codes and caller-facing messages for requests that pass validation but are still rejected.
_SHOP_ERROR_MESSAGES = {
    "unknown_shop": "shop_name must name exactly one known shop",
    "no_country": "use_gmc_transition_id needs a shop that has a country",
}


def with_outcomes(requests_df: DataFrame, shops: DataFrame) -> DataFrame:
    """Set each request's ``shop_id`` to the unique shop matching its shop name, and add ``errors`` and ``outcome``.

    The outcome is ``invalid``, ``unknown_shop`` or ``no_country`` if rejected, otherwise ``listed`` or ``exported``.
    """
    shops_by_name = shops.groupBy("shop_name").agg(
        *exprs(
            "count(*) AS shops",
            "min(shop_id) AS shop_id",
            "min(country_code) AS country_code",
        )
    )
    with_shop_name = requests_df.drop("shop_id").selectExpr(
        "*", f"{requests.option_value('shop_name')} AS shop_name"
    )
    resolved = join_lookup(
        with_shop_name, shops_by_name.where("shops = 1").drop("shops"), ["shop_name"]
    )
    outcome_expr = f"""CASE
        WHEN size(errors) > 0 THEN 'invalid'
        WHEN shop_id IS NULL THEN 'unknown_shop'
        WHEN request_type = 'list' THEN 'listed'
        WHEN {requests.USES_TRANSITION_ID} AND coalesce(country_code, '') = '' THEN 'no_country'
        ELSE 'exported' END"""
    return requests.with_errors(resolved).selectExpr("*", f"{outcome_expr} AS outcome")


def due_requests(
    outcomes: DataFrame, requests_df: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return each shop's latest request with outcome ``exported``. Only these are parsed into ``settings``."""
    order_by = ["requested_at", "request_id"]
    latest = requests.get_latest_per_shop(
        outcomes.where("outcome = 'exported'").select("shop_id", *order_by)
    )
    selected = matching(
        requests_df, stage(latest.select("request_id"), "latest_requests")
    )
    export_requests = requests.get_latest_per_shop(
        with_outcomes(selected, shops).where("outcome = 'exported'")
    )
    return requests.with_settings(export_requests).select(
        "shop_id", "request_id", "settings"
    )


def get_rejections(outcomes: DataFrame) -> DataFrame:
    """Return an ``error_code`` and ``message`` for each request rejected by :func:`with_outcomes`."""
    message_expr = lookup(
        "outcome",
        {code: literal(message) for code, message in _SHOP_ERROR_MESSAGES.items()},
    )
    shop_errors = outcomes.where(f"outcome IN ({literals(_SHOP_ERROR_MESSAGES)})")
    return requests.get_validation_errors(outcomes).union(
        shop_errors.selectExpr("request_id", "shop_id", "outcome", message_expr)
    )


def log_requests(requests_df: DataFrame, log_dir: str) -> DataFrame:
    """Append requests not yet logged in ``log_dir``, with secrets removed. Return the entries for all input requests."""
    spark = requests_df.sparkSession
    timestamp_expr = format_utc("requested_at", "yyyy-MM-dd'T'HH:mm:ss")
    entries = requests_df.selectExpr(
        "request_id",
        f"{format_utc('requested_at', 'yyyy_MM')} AS log_month",
        f"concat({timestamp_expr}, '+00:00') AS logged_time",
        f"{requests.PUBLIC_OPTIONS} AS connection_info",
        f"size({or_no_items('connection_info')}) - size({requests.PUBLIC_OPTIONS}) AS removed_count",
    ).distinct()
    new_entries = entries
    if SharedPath(spark, log_dir).exists():
        new_entries = find_new_rows(
            entries, spark.read.schema(entries.schema).json(log_dir), ["request_id"]
        )
    # With the default attempt id, the commit would also publish pending files left by an interrupted run.
    writer = new_entries.write.option(
        "mapreduce.job.application.attempt.id", random.randrange(1, 2**31)
    )
    writer.mode("append").partitionBy("log_month").json(log_dir, ignoreNullFields=False)
    return entries
