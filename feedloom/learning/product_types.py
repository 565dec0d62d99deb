"""Derive rules that map shops' free-text product types to category paths."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.categories import path_prefixes, path_names, product_paths
from feedloom.catalog.keys import PRODUCT_KEY
from feedloom.catalog.products import read_catalog
from feedloom.functions.sql import exprs
from feedloom.learning.features import words
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_last
from feedloom.sinks.store import Store
from feedloom.sources.tables import read_table
from feedloom.workspace import stage

# Weight of the cross-shop prior for a product type, as an equivalent number of the shop's own products.
GLOBAL_VOTE_WEIGHT = 4

_SHOP_TYPE_KEY = ["shop_id", "type_key"]


def type_key(text: str) -> str:
    """Return SQL that normalizes a product type into a join key: lowercase words without a plural "s"."""
    return rf"regexp_replace(array_join({words(text)}, ' '), r'(?<=\w\w[^\Ws])s\b', '')"


def map_product_types(products: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Derive one rule per shop and ``product_type`` from ``products``, some of which have a category ``path``.

    Each categorised product votes for every prefix of its path. At each depth, a shop's votes for a type are
    smoothed with the global vote shares, where a category whose name matches the type gets one extra vote.
    Shops with few categorised products thus follow the global prior, while enough shop-level votes override it.
    The rule uses the deepest path that meets ``min_confidence``. If none does, it uses the highest-confidence
    path and is flagged for review.
    """
    normalized = products.selectExpr(
        "shop_id", "product_type", "path", f"{type_key('product_type')} AS type_key"
    )
    counts = stage(
        normalized.where("trim(product_type) != ''")
        .groupBy(*normalized.columns)
        .count(),
        "type_counts",
    )
    shop_votes = (
        counts.selectExpr(
            *_SHOP_TYPE_KEY,
            "count",
            f"posexplode({path_prefixes('path')}) AS (level, category_path)",
        )
        .groupBy(*_SHOP_TYPE_KEY, "level", "category_path")
        .agg(*exprs("sum(count) AS votes"))
    )
    shares = stage(_global_vote_shares(shop_votes), "type_shares")
    path_key = ["type_key", "level", "category_path"]
    global_paths = (
        counts.select(*_SHOP_TYPE_KEY)
        .distinct()
        .join(_select_candidate_paths(shares, min_confidence), "type_key")
    )
    candidates = join_lookup(
        shop_votes.join(global_paths, ["shop_id", *path_key], "full"), shares, path_key
    )
    shop_totals = shop_votes.groupBy(*_SHOP_TYPE_KEY, "level").agg(
        *exprs("sum(votes) AS total")
    )
    confidence = f"(coalesce(votes, 0) + {GLOBAL_VOTE_WEIGHT} * coalesce(share, 0)) / (coalesce(total, 0) + {GLOBAL_VOTE_WEIGHT})"
    scored = join_lookup(
        candidates, shop_totals, [*_SHOP_TYPE_KEY, "level"]
    ).selectExpr(
        *_SHOP_TYPE_KEY, "level", "category_path", f"{confidence} AS confidence"
    )
    order_by = [
        f"IF(confidence >= {min_confidence}, level, -1)",
        "confidence",
        "-level",
        "category_path",
    ]
    best_paths = keep_last(
        _cap_confidence_by_ancestors(stage(scored, "type_scores")),
        _SHOP_TYPE_KEY,
        order_by,
    )

    type_counts = counts.groupBy(*_SHOP_TYPE_KEY, "product_type").agg(
        *exprs(
            "sum(count) AS product_count",
            "sum(IF(path IS NULL, 0, count)) AS categorised_count",
        )
    )
    review_reason = f"IF(confidence IS NULL, 'no_evidence', IF(confidence < {min_confidence}, 'low_confidence', NULL))"
    return join_lookup(type_counts, best_paths, _SHOP_TYPE_KEY).selectExpr(
        "shop_id",
        "product_type",
        "category_path",
        "level + 1 AS depth",
        "confidence",
        "product_count",
        "categorised_count",
        f"{review_reason} IS NOT NULL AS needs_review",
        f"{review_reason} AS review_reason",
    )


def _cap_confidence_by_ancestors(scored: DataFrame) -> DataFrame:
    """Cap each path's confidence at its ancestors' minimum, so conflicting shorter paths penalize deeper ones."""
    ancestors = scored.selectExpr(
        *_SHOP_TYPE_KEY, "category_path AS ancestor", "confidence"
    )
    return (
        scored.selectExpr(
            "* EXCEPT (confidence)",
            f"explode({path_prefixes('category_path')}) AS ancestor",
        )
        .join(ancestors, [*_SHOP_TYPE_KEY, "ancestor"], "left")
        .groupBy(*_SHOP_TYPE_KEY, "level", "category_path")
        .agg(*exprs("min(coalesce(confidence, 0)) AS confidence"))
    )


def _global_vote_shares(shop_votes: DataFrame) -> DataFrame:
    """Compute each path's global vote ``share`` per type and depth, adding 1 to the total to discount small samples."""
    path_columns = ["level", "category_path"]
    leaf_name = f"element_at({path_names('category_path')}, -1)"
    paths = shop_votes.select(*path_columns).distinct()
    name_match_votes = paths.selectExpr(
        f"{type_key(leaf_name)} AS type_key", *path_columns, "1L AS votes"
    )
    votes = name_match_votes.union(shop_votes.select(*name_match_votes.columns)).where(
        "type_key != ''"
    )
    counts = votes.groupBy("type_key", *path_columns).agg(*exprs("sum(votes) AS votes"))
    totals = counts.groupBy("type_key", "level").agg(*exprs("sum(votes) + 1 AS total"))
    return join_lookup(counts, totals, ["type_key", "level"]).selectExpr(
        "type_key", *path_columns, "votes / total AS share"
    )


def _select_candidate_paths(shares: DataFrame, min_confidence: float) -> DataFrame:
    """Return the paths that could be selected for a shop that has no votes for them.

    In such a shop, a path's confidence is at most its global share. A candidate must therefore either have a share
    of at least ``min_confidence`` or be the fallback: the top-level path with the highest share.
    """
    fallback_paths = keep_last(
        shares.where("level = 0"), ["type_key"], ["share", "category_path"]
    )
    return (
        shares.where(f"share >= {min_confidence}")
        .unionByName(fallback_paths)
        .drop("share")
        .distinct()
    )


def product_type_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each shop's product types to category paths.

    Publishes high-confidence mappings as ``rules``, which a feed joins on shop and product type, and the remaining
    mappings as ``review_list``. Returns both.
    """
    catalog = read_catalog(spark, data_dir, product=["productType"])
    paths = product_paths(
        catalog.variants(), read_table(spark, data_dir, "category_nodes")
    )
    product_types = catalog.products().selectExpr(
        *PRODUCT_KEY, "product.productType AS product_type"
    )
    products = product_types.join(paths, PRODUCT_KEY, "left")
    mappings = stage(map_product_types(products), "type_mappings")
    with Store(spark, out_dir).publish("product_types") as release:
        release.write(
            "rules",
            mappings.where("NOT needs_review").drop("needs_review", "review_reason"),
        )
        release.write(
            "review_list", mappings.where("needs_review").drop("needs_review")
        )
    return mappings
