"""Product translations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.keys import PRODUCT_KEY
from feedloom.functions.naming import translation_column
from feedloom.functions.text import or_empty
from feedloom.operators.keyed import keep_last
from feedloom.sources.exports import LINE_KEY, LIST_ORDER, load_export
from feedloom.sources.formats import TRANSLATED_PRODUCT, TRANSLATIONS
from feedloom.sources.tables import read_table


class Translations:
    """Reader for the translation export. Each file holds one locale, so product records are not deduplicated."""

    def __init__(self, raw: DataFrame, *, audited: bool = False):
        self.export = load_export(
            raw, TRANSLATIONS, {TRANSLATED_PRODUCT: ["translations"]}, audited=audited
        )

    def entries(self) -> DataFrame:
        """Return each translation's ``locale``, ``key`` and ``value`` (empty if null), plus its ``column_name``."""
        exploded = self.export.records(TRANSLATED_PRODUCT).selectExpr(
            *LINE_KEY,
            "record_id AS product_id",
            "posexplode(product.translations) AS (list_place, entry)",
        )
        return exploded.selectExpr(
            *LINE_KEY,
            "list_place",
            "product_id",
            *(
                f"{or_empty(f'entry.{name}')} AS {name}"
                for name in ("locale", "key", "value")
            ),
            f"{translation_column('entry.locale', 'entry.key')} AS column_name",
        )


def read_translations(spark: SparkSession, data_dir: str) -> Translations:
    return Translations(read_table(spark, data_dir, TRANSLATIONS.table))


def get_latest_values(entries: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return the latest ``value`` for each product and combination of the ``per`` columns."""
    dedup_key = [*PRODUCT_KEY, *per]
    return keep_last(
        entries.select(*dedup_key, *LIST_ORDER, "value"), dedup_key, LIST_ORDER
    ).drop(*LIST_ORDER)
