"""Prefix filtering: bucket texts by their rarest shingles so that similar texts are guaranteed to share a bucket.

Sort each shingle set by ascending frequency. Two sets that meet a similarity threshold t then share a shingle within
the first ``1 - t`` of the larger set and the first ``(1 - t) / (1 + t)`` of the smaller. Frequent shingles from a shared
template sort last, so they do not generate candidate pairs. See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection" (WWW 2008).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.llm.frames import to_list_array, map_text_batches, to_utf8_bytes
from feedloom.llm.shingles import ShingleSimilarity
from feedloom.operators.joins import join_lookup
from feedloom.workspace import stage, unstage


def build_prefix_buckets(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """For each row (``doc_id``, ``text``), return every ``bucket`` that may contain a match, with its row ``count``."""

    def compute_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.shingle_sets(to_utf8_bytes(batch["text"]))
        members = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.cumsum([0, *map(len, shingle_sets)]),
        )
        return {"doc_id": batch["doc_id"], "members": members}

    shingle_sets = map_text_batches(
        texts.select("doc_id", "text"),
        compute_shingles,
        "doc_id BIGINT, members ARRAY<BIGINT>",
    )
    shingle_sets = stage(
        shingle_sets.selectExpr("*", "monotonically_increasing_id() AS row_no"),
        "shingle_sets",
    )
    entries = shingle_sets.selectExpr(
        "row_no",
        "doc_id",
        "bigint(size(members)) AS size",
        "explode(members) AS bucket",
    )
    shared_shingles = join_lookup(
        entries,
        entries.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "inner",
    )

    # The overlap from a given shingle onward is bounded by the number of shingles remaining in the set.
    remaining_expr = "100L * row_number() OVER (PARTITION BY row_no ORDER BY count DESC, bucket) AS percent_left"
    min_percent = similarity.min_percent
    prefixes = shared_shingles.selectExpr("*", remaining_expr).where(
        f"percent_left >= {min_percent} * size"
    )
    in_short_prefix = f"percent_left * {100 + min_percent} >= {200 * min_percent} * size AS suits_smaller"
    prefixes = stage(
        prefixes.selectExpr("doc_id", "bucket", in_short_prefix), "rare_shingles"
    )
    unstage(shingle_sets)
    buckets = prefixes.groupBy("bucket").agg(
        *exprs("count(*) AS count", "bool_or(suits_smaller) AS is_live")
    )
    candidate_buckets = buckets.where("count > 1 AND is_live")
    return join_lookup(prefixes, candidate_buckets, ["bucket"], "inner").select(
        "doc_id", "bucket", "count"
    )
