"""Collections and their product memberships."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import COLLECTION_KEY, PRODUCT_KEY
from feedloom.functions.sql import exprs, collect_sorted, struct
from feedloom.functions.text import compact_json, json_object_from_members, or_empty
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_last
from feedloom.sources.exports import FILE_ORDER, load_export
from feedloom.sources.formats import (
    COLLECTION,
    COLLECTION_METAFIELD,
    COLLECTIONS,
    COLLECTION_MEMBER,
)
from feedloom.sources.tables import read_table

COLLECTION_TYPES = ("custom", "smart")
LIST_FIELDS = ("handle", "title", "id")
LIST_COLUMNS = tuple(
    f"{kind}_collections_{field}" for kind in COLLECTION_TYPES for field in LIST_FIELDS
)
META_COLUMNS = tuple(f"{kind}_collections_meta" for kind in COLLECTION_TYPES)


class Collections:
    """Reader for the collection export. Set ``with_meta`` to include collection-level metafields."""

    def __init__(
        self, raw: DataFrame, *, with_meta: bool = False, audited: bool = False
    ):
        self.with_meta = with_meta
        fields = {
            COLLECTION: list(COLLECTION.fields),
            COLLECTION_MEMBER: [],
            COLLECTION_METAFIELD: (
                list(COLLECTION_METAFIELD.fields) if with_meta else []
            ),
        }
        self.export = load_export(raw, COLLECTIONS, fields, audited=audited)

    def collections(self) -> DataFrame:
        """Return each collection's ``handle``, ``title`` and ``kind`` from its last record in file order."""
        records = self.export.records(COLLECTION).selectExpr(
            *COLLECTION_KEY,
            *FILE_ORDER,
            "collection.handle",
            "collection.title",
            "IF(collection.ruleSet IS NULL, 'custom', 'smart') AS kind",
        )
        return keep_last(records, COLLECTION_KEY, FILE_ORDER).drop(*FILE_ORDER)

    def members(self) -> DataFrame:
        """Return the distinct (collection, product) pairs."""
        return self._member_lines().drop(*FILE_ORDER).distinct()

    def by_product(self) -> DataFrame:
        """Aggregate each product's collections into feed columns, ordered by each membership's first occurrence."""
        memberships = (
            self._member_lines()
            .groupBy(*COLLECTION_KEY, "product_id")
            .agg(*exprs(f"min(struct({', '.join(FILE_ORDER)})) AS joined"))
        )
        collections = self.collections()
        field_exprs = {
            "handle": or_empty("handle"),
            "title": or_empty("title"),
            "id": or_empty("collection_id"),
        }
        columns = [
            f"array_join({kind}.{field}, '|') AS {kind}_collections_{field}"
            for kind in COLLECTION_TYPES
            for field in LIST_FIELDS
        ]
        if self.with_meta:
            collections = collections.join(
                self._metafield_lists(), COLLECTION_KEY, "left"
            )
            field_exprs["meta"] = (
                """concat('"', collection_id, '":', coalesce(meta, '[]'))"""
            )
            columns += [
                f"{json_object_from_members(f'{kind}.meta')} AS {kind}_collections_meta"
                for kind in COLLECTION_TYPES
            ]
        agg_exprs = [
            collect_sorted(struct(**field_exprs), ["joined"], where=f"kind = '{kind}'")
            + f" AS {kind}"
            for kind in COLLECTION_TYPES
        ]
        enriched = join_lookup(memberships, collections, COLLECTION_KEY, "inner")
        return (
            enriched.groupBy(*reversed(PRODUCT_KEY))
            .agg(*exprs(*agg_exprs))
            .selectExpr(*PRODUCT_KEY, *columns)
        )

    def _member_lines(self) -> DataFrame:
        return self.export.records(COLLECTION_MEMBER).selectExpr(
            *COLLECTION_KEY, "record_id AS product_id", *FILE_ORDER
        )

    def _metafield_lists(self) -> DataFrame:
        entry = struct(
            **{
                name: or_empty(f"metafield.{name}")
                for name in COLLECTION_METAFIELD.fields
            }
        )
        meta_json = compact_json(collect_sorted(entry, FILE_ORDER, reverse=True))
        return (
            self.export.records(COLLECTION_METAFIELD)
            .groupBy(*COLLECTION_KEY)
            .agg(*exprs(f"{meta_json} AS meta"))
        )


def read_collections(spark: SparkSession, data_dir: str) -> Collections:
    return Collections(read_table(spark, data_dir, COLLECTIONS.table))
