"""Detect near-duplicate documents with MinHash LSH, without materializing all pairs in a bucket.

1. Compute a sketch for every text and deduplicate identical texts.
2. Select *candidates*: documents that share an LSH bucket with a document that has a similar signature.
3. Compare each candidate exactly with its *anchor*, the best-connected document in any of its buckets. Matches form
   the anchor's *core*, a single component that needs no further internal comparisons. Non-matches form its *fringe*.
   A cluster of near duplicates of any size therefore costs about one comparison per member.
   A large fringe indicates that many dissimilar texts share buckets, e.g. pages built from one template. Those
   buckets are then replaced by prefix filtering on the rarest shingles, which is exact, and the step is repeated once.
4. Compare the remaining pairs exactly, block by block: within each fringe, and between any two cores or fringes
   wherever their members share buckets.
5. Compute connected components from the edges with the large-star/small-star algorithm.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.sql import exprs
from feedloom.llm.components import find_connected_components, union_sets
from feedloom.llm.frames import (
    select_id_and_text,
    map_text_batches,
    matrix_to_list_array,
    slice_text_batches,
    unwrap_struct,
    to_utf8_bytes,
    wrap_in_struct,
)
from feedloom.llm.prefix_filter import build_prefix_buckets
from feedloom.llm.shingles import SIGNATURE_LONGS, ShingleSimilarity
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_first
from feedloom.workspace import eager_shuffle_cleanup, stage, stage_with_metrics, unstage


@dataclass(frozen=True)
class TaskLimits:
    """Size limits for a unit of work. Larger buckets and groups are split, never truncated."""

    bucket_documents: int = 64
    block_documents: int = 256
    block_bytes: int = 2 << 20
    fringe_documents: int = 2048


def find_near_duplicates(
    documents: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster rows (``doc_id``, ``text``) by transitive similarity. Every edge is verified on full shingle sets.

    Returns each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``
    (whether that id is its own). Rows with a null id, null text or no words match nothing and are kept. Rows that
    share an id are treated as one document, which can match through any of its texts. Texts are never truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents)
    with eager_shuffle_cleanup(documents.sparkSession):
        sketches = stage(_compute_sketches(texts, similarity), "sketches")
        distinct_sketches = stage(
            keep_first(sketches.where("digest IS NOT NULL"), ["digest"], ["doc_id"]),
            "distinct_texts",
        )
        candidates = stage(
            _find_candidates(distinct_sketches, similarity, limits), "suspects"
        )
        members = _assign_core_membership(candidates, texts, similarity)
        fringe_sizes = members.where("NOT in_core").groupBy("anchor").count()
        if not fringe_sizes.where(f"count > {limits.fringe_documents}").isEmpty():
            previous_members, candidates = members, stage(
                _split_large_buckets(members, similarity, limits), "suspects"
            )
            members = _assign_core_membership(
                candidates, previous_members.select("doc_id", "text"), similarity
            )
            unstage(previous_members)
        core_edges = members.where("in_core").selectExpr("doc_id AS a", "anchor AS b")
        components = find_connected_components(
            core_edges.union(_find_remaining_edges(members, similarity, limits))
        )
        unstage(members)

    labeled = distinct_sketches.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    lowest_ids = labeled.selectExpr(
        "digest", "coalesce(component_id, doc_id) AS lowest"
    )
    return join_lookup(sketches, lowest_ids, ["digest"]).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(lowest = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the full rows kept by :func:`find_near_duplicates`. For duplicate ids, keep the first row by text."""
    labeled = find_near_duplicates(documents, similarity).where("doc_id IS NOT NULL")
    per_id = labeled.groupBy("doc_id").agg(
        *exprs("bool_and(kept) AS kept", "count(*) AS n_rows")
    )
    duplicates, (repeated_id_count,) = stage_with_metrics(
        per_id.where("NOT kept OR n_rows > 1"), "duplicates", "count_if(kept)"
    )
    rows = wrap_in_struct(documents, "doc_id")
    deduplicated = rows.join(duplicates, "doc_id", "left_anti")
    if repeated_id_count:
        repeated_id_rows = rows.join(duplicates.where("kept"), "doc_id", "left_semi")
        deduplicated = deduplicated.unionByName(
            keep_first(repeated_id_rows, ["doc_id"], ["row.text"])
        )
    return unwrap_struct(deduplicated)


def _compute_sketches(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Compute each row's LSH buckets and signature. The text ``digest`` is null for rows with no id or no shingles."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.shingle_sets(to_utf8_bytes(batch["text"]))
        buckets, signatures = similarity.sketch(shingle_sets)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "buckets": matrix_to_list_array(buckets),
            "signature": matrix_to_list_array(signatures),
        }

    schema = "doc_id BIGINT, digest BINARY, n_shingles BIGINT, buckets ARRAY<BIGINT>, signature ARRAY<BIGINT>"
    sketches = map_text_batches(
        texts.selectExpr("*", "unhex(sha2(text, 256)) AS digest"), sketch_batch, schema
    )
    return sketches.withColumn(
        "digest", F.expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )


def _find_candidates(
    distinct_sketches: DataFrame, similarity: ShingleSimilarity, limits: TaskLimits
) -> DataFrame:
    """Return candidates with the ``buckets`` that may contain a match and those buckets' total size (``company``).

    Signatures are checked here for buckets small enough to collect, which filters out chance collisions before any
    text is joined. All members of larger buckets pass through and are verified block by block later.
    """
    entries = distinct_sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    collisions = join_lookup(
        entries,
        entries.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "inner",
    )
    with_signatures = collisions.join(
        distinct_sketches.select("doc_id", "signature"), "doc_id"
    )
    split_key = exprs(f"IF(count > {limits.bucket_documents}, doc_id, NULL) AS alone")
    members_agg = exprs("collect_list(struct(doc_id, signature)) AS members")
    buckets = with_signatures.groupBy("bucket", "count", *split_key).agg(*members_agg)

    distance = " + ".join(
        f"bit_count(x.signature[{n}] ^ y.signature[{n}])"
        for n in range(SIGNATURE_LONGS)
    )
    has_match = f"exists(members, y -> x.doc_id != y.doc_id AND {distance} <= {similarity.max_differing_bits})"
    verified = buckets.selectExpr(
        "bucket",
        "count",
        f"inline(filter(members, x -> alone IS NOT NULL OR {has_match}))",
    )
    return verified.groupBy("doc_id", "signature").agg(
        *exprs("collect_list(bucket) AS buckets", "sum(count) AS company")
    )


def _assign_core_membership(
    candidates: DataFrame, texts: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    """Add ``anchor`` and ``in_core`` to the staged ``candidates``. Stages the result and unstages the input."""
    anchored = stage(_with_anchors(candidates, texts), "anchored_suspects")
    members = stage(_compare_with_anchors(anchored, similarity), "cores_and_fringes")
    unstage(candidates, anchored)
    return members


def _split_large_buckets(
    members: DataFrame, similarity: ShingleSimilarity, limits: TaskLimits
) -> DataFrame:
    """Return the candidates left after replacing oversized buckets with prefix-filter buckets, which lose no matches."""
    entries = members.selectExpr("doc_id", "signature", "explode(buckets) AS bucket")
    with_counts = join_lookup(entries, entries.groupBy("bucket").count(), ["bucket"])
    is_large = f"count > {limits.bucket_documents}"
    large_bucket_members = members.join(
        with_counts.where(is_large), "doc_id", "left_semi"
    )
    prefix_entries = build_prefix_buckets(large_bucket_members, similarity).join(
        members.select("doc_id", "signature"), "doc_id"
    )
    return (
        with_counts.where(f"NOT {is_large}")
        .unionByName(prefix_entries)
        .groupBy("doc_id", "signature")
        .agg(*exprs("collect_set(bucket) AS buckets", "sum(count) AS company"))
    )


def _with_anchors(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each candidate's ``text`` and ``anchor``, the document with the highest ``company`` in any of its buckets."""
    entries = candidates.selectExpr("doc_id", "company", "explode(buckets) AS bucket")
    bucket_anchors = entries.groupBy("bucket").agg(
        *exprs("min(struct(-company, doc_id)) AS hub")
    )
    anchors = (
        join_lookup(entries, bucket_anchors, ["bucket"])
        .groupBy("doc_id")
        .agg(*exprs("min(hub).doc_id AS anchor"))
    )
    anchored = candidates.drop("company").join(anchors, "doc_id").join(texts, "doc_id")
    return anchored.dropDuplicates(["doc_id", "signature", "text"])


def _compare_with_anchors(
    anchored: DataFrame, similarity: ShingleSimilarity
) -> DataFrame:
    @F.arrow_udf("BOOLEAN")
    def is_similar(texts: pa.Array, anchor_texts: pa.Array) -> pa.Array:
        matches = []
        for batch in slice_text_batches(
            [pa.record_batch({"text": texts, "anchor_text": anchor_texts})]
        ):
            matches += map(
                similarity.is_alike,
                *(
                    similarity.shingle_sets(to_utf8_bytes(column))
                    for column in batch.columns
                ),
            )
        return pa.array(matches, pa.bool_())

    paired = anchored.join(
        anchored.selectExpr("doc_id AS anchor", "text AS anchor_text"), "anchor"
    )
    in_core = is_similar("text", "anchor_text").alias("in_core")
    n_bytes = F.octet_length("text").alias("n_bytes")
    return paired.select(*anchored.columns, in_core, n_bytes)


def _find_remaining_edges(
    members: DataFrame, similarity: ShingleSimilarity, limits: TaskLimits
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all similar documents that share a bucket but not a core."""
    block_count = f"ceil(greatest(count(*) / {limits.block_documents}, sum(n_bytes) / {limits.block_bytes}))"
    group_sizes = members.groupBy("anchor", "in_core").agg(
        *exprs(f"{block_count} AS blocks", "count(*) AS size")
    )
    entries = join_lookup(members, group_sizes, ["anchor", "in_core"]).selectExpr(
        "doc_id",
        "struct(anchor, in_core, blocks, size) AS own",
        "explode(buckets) AS bucket",
    )
    bucket_groups = entries.selectExpr("bucket", "own AS other").distinct()
    group_pairs = join_lookup(entries, bucket_groups, ["bucket"], "inner").where(
        "own != other OR NOT own.in_core AND own.size > 1"
    )
    comparisons = (
        group_pairs.select("doc_id", "own", "other").distinct().join(members, "doc_id")
    )

    # Hash each document to a block of its own group, then replicate it to one tile (block pair) per block of the other.
    tiles = comparisons.selectExpr(
        "*", "explode(sequence(0, other.blocks - 1)) AS other_block"
    ).selectExpr(
        "doc_id",
        "signature",
        "text",
        "xxhash64(own, pmod(xxhash64(doc_id), own.blocks)) AS mine",
        "xxhash64(other, other_block) AS theirs",
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    keyed = tiles.selectExpr(
        "*",
        "least(mine, theirs) AS left_block",
        "greatest(mine, theirs) AS right_block",
    )
    return keyed.groupBy("left_block", "right_block").applyInArrow(
        compare_blocks, "a BIGINT, b BIGINT"
    )


def _find_tile_edges(tile: pa.Table, similarity: ShingleSimilarity) -> pa.Table:
    """Return a spanning forest of matches across two blocks or within one, filtered by signature and verified exactly."""
    ids, own_blocks, other_blocks = (
        tile[name].to_numpy() for name in ("doc_id", "mine", "theirs")
    )
    left, right = np.flatnonzero(own_blocks <= other_blocks), np.flatnonzero(
        own_blocks >= other_blocks
    )
    signatures = (
        pc.list_flatten(tile["signature"])
        .to_numpy()
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    distances = np.bitwise_count(signatures[left, None] ^ signatures[right]).sum(axis=2)
    is_candidate = (distances <= similarity.max_differing_bits) & (
        ids[left, None] != ids[right]
    )
    left, right = left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]

    roots = np.arange(len(tile))
    if len(left):
        shingle_sets = (
            similarity.shingle_sets(to_utf8_bytes(tile["text"].take(indices)))
            for indices in (left, right)
        )
        rows, columns = np.nonzero(similarity.alike_pairs(*shingle_sets))
        union_sets(roots, left[rows], right[columns])
    has_edge = ids != ids[roots]
    return pa.table({"a": ids[has_edge], "b": ids[roots][has_edge]})
