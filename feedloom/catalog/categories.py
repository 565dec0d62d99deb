"""Merchant-assigned product categories."""

from pyspark.sql import DataFrame

from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.functions.gid import gid_id
from feedloom.operators.keyed import keep_first, keep_last

PATH_SEPARATOR = " > "


def path_names(path: str) -> str:
    return f"split({path}, '{PATH_SEPARATOR}')"


def path_prefixes(path: str) -> str:
    """Build SQL for all prefixes of ``path``, root first: ``A > B`` yields ``A`` and ``A > B``."""
    names = path_names(path)
    return f"transform({names}, (name, place) -> concat_ws('{PATH_SEPARATOR}', slice({names}, 1, place + 1)))"


def decode_nodes(nodes: DataFrame) -> DataFrame:
    """Extract ``variant_id`` (null if invalid) and the ``category`` struct from fetched nodes."""
    return nodes.selectExpr(
        "shop_id",
        "node_id",
        "variant_gid",
        f"{gid_id('variant_gid')} AS variant_id",
        "product.productCategory.productTaxonomyNode AS category",
    )


def variant_paths(nodes: DataFrame) -> DataFrame:
    """Return the category ``path`` of each variant whose latest node has one."""
    valid_nodes = decode_nodes(nodes).where("variant_id IS NOT NULL")
    paths = valid_nodes.selectExpr(*VARIANT_KEY, "node_id", "category.fullName AS path")
    return (
        keep_last(paths, VARIANT_KEY, ["node_id"]).where("path != ''").drop("node_id")
    )


def product_paths(variants: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each product's ``path`` and top-level ``label``, from its categorised variant with the lowest id."""
    categorised = variants.select(*VARIANT_KEY, "product_id").join(
        variant_paths(nodes), VARIANT_KEY
    )
    first_variants = keep_first(categorised, PRODUCT_KEY, ["variant_id"])
    return first_variants.selectExpr(
        *PRODUCT_KEY, "path", f"{path_names('path')}[0] AS label"
    )
