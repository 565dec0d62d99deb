"""Substring join between texts and search strings (needles), without comparing every pair.

Builds an inverted n-gram index over the texts. A text can only contain a needle if it has all the needle's
n-grams, so each needle is checked only against the texts that contain its rarest n-gram.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs, let
from feedloom.operators.joins import join_lookup
from feedloom.operators.sieve import apply_bloom_filter
from feedloom.workspace import stage

# Widths in bytes. Each needle uses the largest that fits, as longer n-grams are more selective. Width 0 matches any text.
_GRAM_WIDTHS = (0, 1, 2, 3, 4, 6, 8, 12, 16, 24, 32)


def substring_join(
    texts: DataFrame, needles: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each row of ``texts`` to every distinct ``needle`` that has the same ``key`` and occurs in its ``text``.

    The result is exact: hashes are only used to select candidates. Nulls never match. ``texts`` is read twice.
    """
    width_expr = f"array_max(filter(array{_GRAM_WIDTHS}, width -> width <= octet_length(needle))) AS width"
    distinct_needles = (
        needles.select(*key, "needle")
        .dropna()
        .distinct()
        .selectExpr("*", "binary(needle) AS bytes", width_expr)
    )
    needle_ngrams = stage(
        distinct_needles.selectExpr(*key, "needle", "width", _explode_ngrams(key)),
        "needle_grams",
    )

    texts_with_id = texts.selectExpr(
        "*", f"xxhash64({', '.join(key)}, text) AS text_id"
    )
    widths = needle_ngrams.groupBy(*key).agg(*exprs("collect_set(width) AS widths"))
    texts_to_index = join_lookup(
        texts_with_id.select(*key, "text_id", "text").distinct(), widths, key, "inner"
    )
    exploded = texts_to_index.selectExpr(
        *key, "text_id", "binary(text) AS bytes", "explode(widths) AS width"
    )
    index = stage(
        apply_bloom_filter(
            exploded.selectExpr("text_id", _explode_ngrams(key)),
            needle_ngrams.select("gram"),
        ),
        "gram_index",
    )

    ngram_counts = join_lookup(needle_ngrams, index.groupBy("gram").count(), ["gram"])
    rarest_ngrams = ngram_counts.groupBy(*key, "needle").agg(
        *exprs("min_by(gram, struct(coalesce(count, 0), gram)) AS gram")
    )
    candidates = join_lookup(index, rarest_ngrams, ["gram"], "inner").drop("gram")
    candidate_texts = join_lookup(texts_with_id, candidates, [*key, "text_id"], "inner")
    return candidate_texts.where("contains(text, needle)").select(
        *texts.columns, "needle"
    )


def _explode_ngrams(key: Sequence[str]) -> str:
    """Build SQL that explodes ``bytes`` into one row per distinct n-gram hash, in linear time.

    Byte offsets avoid counting characters from the start for each n-gram; ``let`` avoids copying the column for each.
    """
    ngram_hash = f"xxhash64({', '.join(key)}, substring(whole, place, width))"
    positions = (
        "IF(length(whole) >= width, sequence(1, length(whole) - width + 1), NULL)"
    )
    return f"explode(array_distinct({let('whole', 'bytes', f'transform({positions}, place -> {ngram_hash})')})) AS gram"
