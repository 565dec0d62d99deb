"""A runtime Bloom filter that drops non-matching rows before they are shuffled for a join.

Spark only injects its own runtime filter when the keys come directly from a small, filtered scan. This implementation
is plain SQL, so it works with keys from any source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sql import exprs, collect_sorted
from feedloom.tuning import get_max_bloom_filter_bytes

# Each key sets 4 bits in one 64-bit word. The false positive rate is about 0.5% at 4 keys per word and over 50% at 32.
_BITS_PER_KEY = 4
_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_SEGMENT_WORDS = 4096


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all its columns, plus some false positives.

    Reads ``keys_df`` twice. The filter is sized by key count, up to the session's limit. If there are enough keys to
    saturate it, no filter is built and ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    key_count = keys_df.count()
    word_count = max(
        1,
        min(key_count // _TARGET_KEYS_PER_WORD, get_max_bloom_filter_bytes(spark) // 8),
    )
    if key_count > _MAX_KEYS_PER_WORD * word_count:
        return df
    # Cast both sides to the same types, since equal numbers of different types hash differently.
    cast_exprs = [
        f"CAST({name} AS {data_type})"
        for name, data_type in df.select(keys_df.columns).dtypes
    ]
    key_hash = f"xxhash64({', '.join(cast_exprs)})"
    word_index = (
        f"int(shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {word_count})"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )

    word_masks = keys_df.selectExpr(f"{word_index} AS word", f"{mask} AS mask").union(
        spark.range(word_count).selectExpr("id", "0L")
    )
    bitset = (
        word_masks.groupBy("word")
        .agg(*exprs("bit_or(mask) AS mask"))
        .groupBy(*exprs(f"word DIV {_SEGMENT_WORDS} AS segment"))
        .agg(*exprs(f"{collect_sorted('mask', ['word'])} AS masks"))
        .selectExpr(f"flatten({collect_sorted('masks', ['segment'])})")
    )
    return df.where(
        F.get(bitset.scalar(), F.expr(word_index)).bitwiseAND(F.expr(mask))
        == F.expr(mask)
    )
