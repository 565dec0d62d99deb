"""Sets of line numbers stored as bitmaps. Each row covers up to 64 lines of a file, including their duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.operators.sieve import apply_bloom_filter
from feedloom.workspace import stage

_WORD_NO_EXPR = "shiftright(line_no, 6) AS word_no"
_BIT_MASK_EXPR = "shiftleft(1L, CAST(line_no & 63 AS INT))"


def build_line_bitmaps(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Encode the distinct ``line_no`` values of each file as one ``bitmap`` per ``word_no``."""
    return lines.groupBy(*file_key, *exprs(_WORD_NO_EXPR)).agg(
        *exprs(f"bit_or({_BIT_MASK_EXPR}) AS bitmap")
    )


def exclude_seen_lines(
    lines: DataFrame, bitmaps: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Return the ``lines`` that are not recorded in any of the ``bitmaps``."""
    join_keys = [*file_key, "word_no"]
    merged_bitmaps = bitmaps.groupBy(*join_keys).agg(*exprs("bit_or(bitmap) AS bitmap"))
    joined = lines.selectExpr("*", _WORD_NO_EXPR).join(
        merged_bitmaps, join_keys, "left"
    )
    return joined.where(f"coalesce(bitmap, 0) & {_BIT_MASK_EXPR} = 0").select(
        *lines.columns
    )


def repeated_lines(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return duplicate rows with their count in ``copies``. A Bloom filter keeps most other rows out of the shuffle."""
    candidate_keys = stage(_find_duplicate_candidates(lines, file_key), "suspect_lines")
    candidates = apply_bloom_filter(
        lines.where("line_no IS NOT NULL"), candidate_keys
    ).union(lines.where("line_no IS NULL"))
    return (
        candidates.groupBy(*lines.columns)
        .agg(*exprs("count(*) AS copies"))
        .where("copies > 1")
    )


def _find_duplicate_candidates(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return a superset of the duplicated ``line_no`` values in each file.

    Lines that occur an even number of times cancel out under XOR. If one duplicate of each does not account for all
    rows in the bitmap word, some line occurred at least three times, so every line seen in that word is a candidate.
    """
    agg_exprs = exprs(
        "count(*) AS deliveries",
        f"bit_or({_BIT_MASK_EXPR}) AS seen",
        f"bit_or({_BIT_MASK_EXPR}) ^ bit_xor({_BIT_MASK_EXPR}) AS even",
    )
    words = (
        lines.groupBy(*file_key, *exprs(_WORD_NO_EXPR))
        .agg(*agg_exprs)
        .where("deliveries > bit_count(seen)")
    )
    bitmap_expr = (
        "IF(deliveries = bit_count(seen) + bit_count(even), even, seen) AS bitmap"
    )
    bits = words.selectExpr(
        *file_key, "word_no", bitmap_expr, "explode(sequence(0, 63)) AS bit_no"
    )
    return bits.where("bit_get(bitmap, bit_no) = 1").selectExpr(
        *file_key, "shiftleft(word_no, 6) + bit_no AS line_no"
    )
