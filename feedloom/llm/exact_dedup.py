"""Find exact duplicate texts by exchanging Golomb-coded fingerprints, to avoid shuffling unique texts.

1. Each input partition is a *sender*. It is staged as a bucket without a shuffle, so responses can be routed back.
2. Each sender sorts its short text fingerprints and sends one encoded message to the *owner* of each fingerprint range.
3. The owner responds to each message with a bitmap marking the fingerprints it also received from another sender.
4. Only those duplicate *candidates* are shuffled, once per sender and text, and compared byte by byte.

See Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import golomb
from feedloom.llm.frames import iter_run_bounds, unwrap_struct, wrap_in_struct
from feedloom.operators.buckets import Buckets
from feedloom.tuning import count_scan_partitions
from feedloom.workspace import stage

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_IS_CANDIDATE = "bit_get(suspects[slot DIV 64], int(slot % 64)) = 1"


@dataclass(frozen=True)
class Exchange:
    """Fingerprint exchange settings. These affect performance only, not the result.

    ``false_alarms`` is the false positive rate for unique texts. Halving it costs one extra bit per fingerprint.
    """

    false_alarms: float = 1 / 512
    sender_rows: int = 1 << 20
    owner_fingerprints: int = 1 << 23


def mark_exact_duplicates(
    documents: DataFrame, exchange: Exchange = Exchange()
) -> DataFrame:
    """Mark rows (``doc_id``, ``text``) whose texts are identical after collapsing ASCII whitespace runs to one space.

    Returns every input row and column, plus ``keep_id`` (the minimum id in its duplicate group), ``group_size``,
    ``kept`` and ``text_sha256`` (the digest of its normalised text). Existing columns with these names are replaced.

    Null texts are treated as empty, and texts are compared in full. Exactly one row per group is kept, even among fully
    identical rows, which all count towards its size. A row with a null id is kept only if every id in its group is
    null. Empty input produces empty output.
    """
    hashed = _stage_hashed_rows(documents, exchange)
    bitmaps = stage(_build_candidate_bitmaps(hashed, exchange), "suspect_bitmaps").toDF(
        "addressee", "suspects"
    )
    join_args = bitmaps.hint("shuffle_hash"), F.expr(
        f"sender = addressee AND {_IS_CANDIDATE}"
    )
    unique = hashed.join(*join_args, "left_anti").selectExpr(
        "row", "digest", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    marked = unique.unionByName(
        _verify_candidates(hashed.join(*join_args, "left_semi"))
    )
    return unwrap_struct(
        marked,
        keep_id="keep_id",
        group_size="group_size",
        kept="kept",
        text_sha256="lower(hex(digest))",
    )


def _normalise_whitespace(text_expr: str) -> str:
    """Return a SQL expression that collapses whitespace. Single spaces are skipped to avoid a replacement per word."""
    return rf"regexp_replace(coalesce({text_expr}, ''), r'[\x20\x09-\x0D]{{2,}}|[\x09-\x0D]', ' ')"


def _stage_hashed_rows(documents: DataFrame, exchange: Exchange) -> DataFrame:
    """Stage each ``row`` with its ``digest``, ``sender`` and ``slot``. Materialising keeps these positions stable."""
    digest_expr = f"unhex(sha2({_normalise_whitespace('text')}, 256)) AS digest"
    indexed = wrap_in_struct(
        documents, digest_expr, "monotonically_increasing_id() AS place"
    ).selectExpr(
        "row",
        "digest",
        f"place DIV {exchange.sender_rows} AS sender",
        f"place % {exchange.sender_rows} AS slot",
    )
    return stage(
        indexed,
        "senders",
        Buckets(
            ["sender"], min(2 * count_scan_partitions(documents) + 1, _MAX_BUCKETS)
        ),
    )


def _build_candidate_bitmaps(hashed: DataFrame, exchange: Exchange) -> DataFrame:
    """Build a bitmap per ``sender`` with one bit per slot, set if any other row has the same fingerprint."""
    num_rows = hashed.count()
    num_owners = max(
        hashed.sparkSession.sparkContext.defaultParallelism,
        num_rows // exchange.owner_fingerprints + 1,
    )
    range_size = max(1, math.ceil(num_rows / exchange.false_alarms / num_owners))

    def encode_messages(rows: pa.Table) -> pa.Table:
        owners, offsets = np.divmod(
            np.unique(rows["fingerprint"].to_numpy()), range_size
        )
        shards = [
            (owners[start], offsets[start:end])
            for start, end in iter_run_bounds(owners)
        ]
        return pa.table(
            {
                "sender": pa.repeat(rows["sender"][0], len(shards)),
                "owner": [owner for owner, _ in shards],
                "count": [len(shard) for _, shard in shards],
                "code": [golomb.encode(shard, range_size) for _, shard in shards],
            }
        )

    def build_responses(messages: pa.Table) -> pa.Table:
        shards = [
            golomb.decode(message["code"], message["count"], range_size)
            for message in messages.to_pylist()
        ]
        _, inverse, sender_counts = np.unique(
            np.concatenate(shards), return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(
            sender_counts[inverse] > 1, np.cumsum(messages["count"].to_numpy())[:-1]
        )
        bitmaps = [np.packbits(mask).tobytes() for mask in duplicate_masks]
        return messages.drop_columns("code").append_column("bitmap", [bitmaps])

    fingerprints = hashed.selectExpr(
        "sender",
        "slot",
        f"pmod(xxhash64(digest), {num_owners * range_size}L) AS fingerprint",
    )
    messages = fingerprints.groupBy("sender").applyInArrow(
        encode_messages, "sender BIGINT, owner BIGINT, count BIGINT, code BINARY"
    )
    responses = (
        messages.repartition(num_owners, "owner")
        .groupBy("owner")
        .applyInArrow(
            build_responses, "sender BIGINT, owner BIGINT, count BIGINT, bitmap BINARY"
        )
    )
    cogrouped = fingerprints.groupBy("sender").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(
        _decode_responses, "sender BIGINT, suspects ARRAY<BIGINT>"
    )


def _decode_responses(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Map the owners' bitmaps from sorted distinct fingerprint order to slot order, and flag local duplicates too."""
    _, inverse, local_counts = np.unique(
        rows["fingerprint"].to_numpy(), return_inverse=True, return_counts=True
    )
    remote_flags = [
        np.unpackbits(
            np.frombuffer(response["bitmap"], np.uint8), count=response["count"]
        )
        for response in answers.sort_by("owner").to_pylist()
    ]
    slots = rows["slot"].to_numpy()
    flags = np.zeros((slots.max() // 64 + 1) * 64, np.uint8)
    flags[slots] = (np.concatenate(remote_flags) | (local_counts > 1))[inverse]
    return pa.table(
        {
            "sender": rows["sender"][:1],
            "suspects": [np.packbits(flags, bitorder="little").view("<i8")],
        }
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content. Deduplicate locally first, so each text is shuffled only once per sender."""
    normalised = candidates.selectExpr(
        "*",
        f"{_normalise_whitespace('row.text')} AS content",
        "struct(row.doc_id IS NULL, row.doc_id, sender, slot) AS claim",
    )
    local_window = "OVER (PARTITION BY digest, sender, content)"
    grouped = normalised.selectExpr(
        "*", f"min(claim) {local_window} AS envoy", f"count(*) {local_window} AS copies"
    )
    members = stage(
        grouped.selectExpr(
            "row",
            "digest",
            "claim",
            "envoy",
            "copies",
            "IF(claim = envoy, content, NULL) AS content",
        ),
        "suspects",
    )
    global_window = "OVER (PARTITION BY digest, content)"
    resolved_groups = members.where("content IS NOT NULL").selectExpr(
        "envoy",
        f"min(envoy) {global_window} AS winner",
        f"sum(copies) {global_window} AS group_size",
    )
    return members.join(resolved_groups, "envoy").selectExpr(
        "row",
        "digest",
        "winner.doc_id AS keep_id",
        "group_size",
        "claim = winner AS kept",
    )
