"""Products and variants from the product export."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.fields import OPTION_CELLS, VARIANT_FIELDS
from feedloom.catalog.keys import PRODUCT_KEY, VARIANT_KEY
from feedloom.functions.commerce import color_key
from feedloom.functions.naming import option_column
from feedloom.functions.sql import exprs, collect_sorted, struct
from feedloom.functions.text import ascii_lower, or_empty
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import keep_first, union_all
from feedloom.operators.substrings import substring_join
from feedloom.sources.exports import (
    FILE_ORDER,
    LINE_KEY,
    ChildList,
    Export,
    FirstChild,
    decode_in_blocks,
    load_export,
)
from feedloom.sources.formats import (
    MEDIA_IMAGE,
    PRESENTMENT_PRICE,
    PRODUCT,
    PRODUCTS,
    PUBLICATION,
    VARIANT,
    ExportFormat,
)
from feedloom.sources.tables import read_table
from feedloom.tuning import get_max_scanned_images
from feedloom.workspace import stage

_IMAGE = "medium.preview.image"
# The media fields that feeds need. Alt text is lowercased once here rather than for every variant that searches it.
_IMAGE_STRUCT = struct(
    src=f"{_IMAGE}.url", lower_alt=ascii_lower(or_empty(f"{_IMAGE}.altText"))
)
_COLOR_SEARCH_KEY = f"{color_key(VARIANT_FIELDS['color'])} AS needle"
_OPTIONS_PROJECTION = "struct(variant.selectedOptions) AS variant"

# Lists of child records, which can be requested like any other field of the parent.
CHILD_LISTS = {
    "media": ChildList(
        MEDIA_IMAGE,
        ("preview",),
        struct(
            height=f"{_IMAGE}.height",
            width=f"{_IMAGE}.width",
            src=f"{_IMAGE}.url",
            alt_text=f"{_IMAGE}.altText",
        ),
        where=f"{_IMAGE}.url IS NOT NULL",
    ),
    "firstUrl": FirstChild(
        MEDIA_IMAGE, ("preview",), f"{_IMAGE}.url", where=f"{_IMAGE}.url IS NOT NULL"
    ),
    "urls": ChildList(
        MEDIA_IMAGE, ("preview",), f"{_IMAGE}.url", where=f"{_IMAGE}.url != ''"
    ),
    # Holds only a product's first images, up to the scan limit; see ``Catalog.with_indexed_urls``.
    "pictures": ChildList(
        MEDIA_IMAGE, ("preview",), _IMAGE_STRUCT, where=f"{_IMAGE}.url != ''"
    ),
    "publications": ChildList(
        PUBLICATION,
        ("publication",),
        "listing.publication",
        where="listing.publication IS NOT NULL",
    ),
    "presentmentPrices": ChildList(
        PRESENTMENT_PRICE, ("price", "compareAtPrice"), "presentment"
    ),
}


class Catalog:
    """Products and variants, deduplicated by shop and id to the first record and its children.

    ``product`` and ``variant`` list the export fields and child lists to decode into structs of the same names;
    other fields are not parsed. ``extras`` is a SQL expression over a raw line that names additional fields to
    return as a string map. With ``audited``, the export also tracks malformed and orphan lines.
    """

    def __init__(
        self,
        raw: DataFrame,
        product: Sequence[str] = (),
        variant: Sequence[str] = (),
        extras: str | None = None,
        *,
        audited: bool = False,
    ):
        requested = {PRODUCT: product, VARIANT: variant}
        self._lists = {
            kind: {name: CHILD_LISTS[name] for name in names if name in CHILD_LISTS}
            for kind, names in requested.items()
        }
        self._is_leading = (
            f"line_no - product_line <= {get_max_scanned_images(raw.sparkSession)}"
        )
        if image_list := self._lists[PRODUCT].get("pictures"):
            self._lists[PRODUCT]["pictures"] = replace(
                image_list, where=f"{image_list.where} AND {self._is_leading}"
            )
        fields = {
            kind: [name for name in names if name not in CHILD_LISTS]
            for kind, names in requested.items()
        }
        fields |= {
            child.kind: child.fields
            for child_lists in self._lists.values()
            for child in child_lists.values()
        }
        self.export = load_export(raw, PRODUCTS, fields, audited=audited, extras=extras)

    def products(self) -> DataFrame:
        return self.export.first_records(PRODUCT, self._lists[PRODUCT]).drop(
            *FILE_ORDER
        )

    def variants(self) -> DataFrame:
        return self.export.first_records(VARIANT, self._lists[VARIANT]).drop(
            *FILE_ORDER
        )

    def variants_with_products(self) -> DataFrame:
        """Join each variant to its product."""
        return join_lookup(self.variants(), self.products(), PRODUCT_KEY)

    def variant_counts(self) -> DataFrame:
        """Return the ``variant_count`` of each product that has variants."""
        return (
            self.export.first_owners(VARIANT)
            .groupBy(*PRODUCT_KEY)
            .agg(*exprs("count(*) AS variant_count"))
        )

    def counted_products(self) -> DataFrame:
        """Return all products with their ``variant_count``."""
        return (
            self.products()
            .join(self.variant_counts(), PRODUCT_KEY, "left")
            .fillna(0, ["variant_count"])
        )

    def pictured_products(self) -> DataFrame:
        """Return products with a product-level image URL. Requires ``media`` but does not build the list."""
        records_with_images = (
            self._own_media().select(*PRODUCT_KEY, "file_id", "product_line").distinct()
        )
        return self.export.under_first_lines(records_with_images, PRODUCT)

    def pictures(self, condition: str = "true") -> DataFrame:
        """Return ``src``, ``lower_alt`` and ``line_no`` per product-level image with a URL. Requires a media list."""
        media = self._own_media().where(condition)
        images = media.selectExpr(
            *LINE_KEY, "product_id", "product_line", f"inline(array({_IMAGE_STRUCT}))"
        )
        return self.export.under_first_lines(images, PRODUCT)

    def with_indexed_urls(
        self, df: DataFrame, *variant_mappings: DataFrame
    ) -> DataFrame:
        """Add ``indexed_urls``: the product's overflow images whose alt text contains the color of ``variant``.

        A product's ``pictures`` list is capped at the scan limit to bound the cost of copying and searching it for
        each variant. The overflow images are joined to the product's distinct colors through an alt text index, so
        the cost per product is linear in its variants, images and matches.

        Colors are read from the export itself, so ``df`` is evaluated only once. If ``df`` may assign a variant to a
        different product than this export does, ``variant_mappings`` must contain those (product, variant) id pairs.
        """
        is_overflow = f"NOT ({self._is_leading})"
        if (
            "pictures" not in self._lists[PRODUCT]
            or not self._own_media().where(is_overflow).count()
        ):
            return df.selectExpr("*", "CAST(NULL AS ARRAY<STRING>) AS indexed_urls")
        grouped = (
            self.pictures(is_overflow)
            .withColumnRenamed("lower_alt", "text")
            .groupBy(*PRODUCT_KEY, "text", "src")
        )
        overflow = stage(
            grouped.agg(*exprs("min(line_no) AS line_no")), "later_pictures"
        )
        join_key = [*PRODUCT_KEY, "needle"]
        keyed_df = df.selectExpr("*", _COLOR_SEARCH_KEY)
        matches = substring_join(
            overflow,
            self._colors_of(overflow.select(*PRODUCT_KEY), variant_mappings),
            PRODUCT_KEY,
        )
        urls = matches.groupBy(*join_key).agg(
            *exprs(f"{collect_sorted('src', ['line_no'])} AS indexed_urls")
        )
        return join_lookup(keyed_df, stage(urls, "color_urls"), join_key).drop("needle")

    def _colors_of(
        self, products: DataFrame, variant_mappings: Sequence[DataFrame]
    ) -> DataFrame:
        """Return a superset of the variant colors of ``products``, as the search key column ``needle``."""
        variants = self.export.records(VARIANT).selectExpr(
            *PRODUCT_KEY, "variant_id", _OPTIONS_PROJECTION
        )
        candidate_dfs = [matching(variants, products)]
        for mapping in variant_mappings:
            remapped = join_lookup(
                variants.drop("product_id"),
                matching(mapping, products),
                VARIANT_KEY,
                "inner",
            )
            # Product-only rows are placeholders for variants missing from this export.
            candidate_dfs += [remapped, products]
        return union_all(candidate_dfs).selectExpr(*PRODUCT_KEY, _COLOR_SEARCH_KEY)

    def _own_media(self) -> DataFrame:
        return self.export.records(MEDIA_IMAGE).where(
            f"variant_id IS NULL AND {_IMAGE}.url != ''"
        )

    def first_prices_by_currency(self) -> DataFrame:
        """Return the first presentment ``amount`` per variant and ``currency``. Requires ``presentmentPrices``."""
        parent_key = [*VARIANT_KEY, "file_id", "variant_line"]
        prices = self.export.records(PRESENTMENT_PRICE).selectExpr(
            *parent_key,
            "line_no",
            "presentment.price.currencyCode AS currency",
            "presentment.price.amount",
        )
        first_prices = keep_first(prices, ["currency", *parent_key], ["line_no"]).drop(
            "line_no"
        )
        return self.export.under_first_lines(first_prices, VARIANT)

    def option_names(self) -> DataFrame:
        """Return the ``column_name`` and index (``list_place``) of each selected option in every variant record."""
        options = self.export.records(VARIANT).selectExpr(
            *LINE_KEY, "posexplode(variant.selectedOptions.name) AS (list_place, name)"
        )
        return options.selectExpr(
            *LINE_KEY, "list_place", f"{option_column('name')} AS column_name"
        )

    def option_cells(self) -> DataFrame:
        """Return one row per variant and option ``column_name``, with the option value in ``cell``."""
        records = self.export.records(VARIANT).selectExpr(
            *LINE_KEY, "variant_id", _OPTIONS_PROJECTION
        )
        variants = keep_first(records, VARIANT_KEY, FILE_ORDER)
        return variants.selectExpr(
            *VARIANT_KEY, f"explode({OPTION_CELLS}) AS (column_name, cell)"
        )


def add_products_without_variants(variants: DataFrame, export: Export) -> DataFrame:
    """Append a row containing only the product key for each product without variants.

    An outer join would be simpler, but Spark cannot split a skewed key on the nullable side of the join.
    """
    product_rows = export.records(PRODUCT).selectExpr(
        *PRODUCT_KEY, "false AS is_variant"
    )
    variant_rows = export.first_owners(VARIANT).selectExpr(*PRODUCT_KEY, "true")
    flagged = (
        product_rows.union(variant_rows)
        .groupBy(*PRODUCT_KEY)
        .agg(*exprs("bool_or(is_variant) AS has_variants"))
    )
    products_without_variants = flagged.where("NOT has_variants").select(*PRODUCT_KEY)
    return variants.unionByName(products_without_variants, allowMissingColumns=True)


def read_catalog(
    spark: SparkSession,
    data_dir: str,
    product: Sequence[str] = (),
    variant: Sequence[str] = (),
) -> Catalog:
    return Catalog(read_table(spark, data_dir, PRODUCTS.table), product, variant)


def read_products(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    return decode_products_without_children(
        read_table(spark, data_dir, PRODUCTS.table), fields
    )


def decode_products_without_children(
    raw: DataFrame, fields: Sequence[str] = (), export: ExportFormat = PRODUCTS
) -> DataFrame:
    """Decode product records only. No parent resolution is needed, so this takes one scan and one aggregation."""
    records = decode_in_blocks(raw, export, {PRODUCT: fields}, [PRODUCT])
    payload_columns = [PRODUCT.column] if fields else []
    products = records.selectExpr(
        *LINE_KEY, "record_id AS product_id", *payload_columns
    )
    return keep_first(products, PRODUCT_KEY, FILE_ORDER).drop(*FILE_ORDER)
