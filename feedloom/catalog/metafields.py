"""Metafields: the custom attributes of products and variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.products import add_products_without_variants
from feedloom.functions.naming import metafield_column
from feedloom.functions.sql import exprs, collect_sorted, struct
from feedloom.functions.text import compact_json, or_empty
from feedloom.operators.keyed import keep_first
from feedloom.sources.exports import FILE_ORDER, LINE_KEY, load_export
from feedloom.sources.formats import METAFIELD, METAFIELDS, VARIANT
from feedloom.sources.tables import read_table

OWNER_KEY = ["shop_id", "owner_type", "owner_id"]


class Metafields:
    """Reader for the metafield export. Only the requested metafield ``fields`` are decoded."""

    def __init__(
        self,
        raw: DataFrame,
        fields: Sequence[str] = tuple(METAFIELD.fields),
        *,
        audited: bool = False,
    ):
        self.export = load_export(raw, METAFIELDS, {METAFIELD: fields}, audited=audited)

    def attributes(self) -> DataFrame:
        """Return one row per metafield record with its owner, including those under duplicate owner records."""
        return self.export.records(METAFIELD).selectExpr(
            *LINE_KEY,
            "product_id",
            "variant_id",
            "IF(variant_id IS NULL, 'product', 'variant') AS owner_type",
            "coalesce(variant_id, product_id) AS owner_id",
            "metafield.*",
        )

    def owners(self) -> DataFrame:
        """Return one row per variant and per product without variants, whether or not they have metafields."""
        return add_products_without_variants(
            self.export.first_owners(VARIANT), self.export
        )


def read_metafields(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = tuple(METAFIELD.fields)
) -> Metafields:
    return Metafields(read_table(spark, data_dir, METAFIELDS.table), fields)


def add_column_name(attributes: DataFrame, namespaced: str = "false") -> DataFrame:
    """Add the ``column_name`` that each attribute maps to in a split feed."""
    name_expr = metafield_column("owner_type", "namespace", "key", namespaced)
    return attributes.selectExpr("*", f"{name_expr} AS column_name")


def attribute_lists(attributes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Aggregate attributes by owner ``key`` into the JSON array ``meta``, in reverse file order.

    Grouping by id and then shop matches the key order of the owner records, so both sides are co-partitioned.
    """
    entry = struct(
        key="key",
        value="value",
        namespace="namespace",
        description=or_empty("description"),
    )
    entries = collect_sorted(entry, FILE_ORDER, reverse=True)
    return attributes.groupBy(*reversed(key)).agg(
        *exprs(f"{compact_json(entries)} AS meta")
    )


def attribute_cells(named_attributes: DataFrame) -> DataFrame:
    """Return one JSON ``cell`` per owner and column name, keeping the first attribute in file order."""
    cell_json = compact_json(
        struct(
            value="value", namespace="namespace", description=or_empty("description")
        )
    )
    cells = named_attributes.selectExpr(
        *OWNER_KEY, "column_name", *FILE_ORDER, f"{cell_json} AS cell"
    )
    return keep_first(cells, [*OWNER_KEY, "column_name"], FILE_ORDER).drop(*FILE_ORDER)
