"""Shop-level attributes used in feeds."""

from pyspark.sql import DataFrame

from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.commerce import storefront_host
from feedloom.functions.numbers import format_decimal
from feedloom.functions.sql import exprs, collect_sorted, or_no_items, struct
from feedloom.functions.text import json_array, json_object_from_members, json_string
from feedloom.operators.joins import join_lookup


def join_shop_details(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Add a ``shop`` struct with the storefront ``host`` and ``country_code``, or null for an unknown shop."""
    shop_struct = struct(host=storefront_host("domain"), country_code="country_code")
    return join_lookup(
        df, shops.selectExpr("shop_id", f"{shop_struct} AS shop"), SHOP_KEY
    )


def tax_rates(countries: DataFrame) -> DataFrame:
    """Return each shop's ``tax_rates``: a JSON object of country and province rates, keyed by country code.

    The JSON is built manually because a province's rate has a mixed type: a number, or ``""`` if missing.
    """
    province_json = f"""concat(
        '{{"tax":', coalesce({format_decimal("p.tax")}, '""'), ',"name":', {json_string("p.name")},
        ',"tax_name":', {json_string("p.tax_name")}, '}}')"""
    country_entry = f"""concat(
        {json_string("code")}, ':{{"name":', {json_string("name")}, ',"tax":', {format_decimal("tax")},
        ',"provinces":', {json_array(f"transform({or_no_items('provinces')}, p -> {province_json})")}, '}}')"""
    return (
        countries.where("tax IS NOT NULL")
        .selectExpr("shop_id", "code", "country_id", f"{country_entry} AS member")
        .groupBy("shop_id", "code")
        .agg(*exprs("min(country_id) AS place", "max_by(member, country_id) AS member"))
        .groupBy("shop_id")
        .agg(
            *exprs(
                f"{json_object_from_members(collect_sorted('member', ['place']))} AS tax_rates"
            )
        )
    )
