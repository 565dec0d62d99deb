"""Keyed table writes: upsert, insert-ignore and unique append. Cost scales with input size, not table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedloom.functions.sql import exprs
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import clashing_keys, find_new_rows
from feedloom.operators.sieve import apply_bloom_filter
from feedloom.sinks.store import Release, Store
from feedloom.sinks.tables import KeyedTable, Table
from feedloom.workspace import stage, unstage

IS_WRITTEN = "effect IN ('inserted', 'updated')"


def compute_upsert_effects(
    table: KeyedTable, store: Store, updates: DataFrame
) -> DataFrame:
    """Return the merged row for each update and its ``effect``: inserted, updated, unchanged or stale.

    ``updates`` has one row per key and may omit columns. Omitted columns keep their stored value, or are null for a
    new key. An update is stale if the stored row takes precedence over it.
    """
    value_cols = [name for name in table.columns if name not in table.key]
    rank = f"struct({', '.join(table.precedence) or 0})"
    stored = table.read(store, updates.select(*table.key)).selectExpr(
        *table.key,
        f"struct({', '.join(value_cols)}) AS stored",
        f"{rank} AS stored_rank",
    )
    # Without the hint, Spark would broadcast a small set of stored rows even though they are already bucketed.
    merged = updates.join(stored.hint("merge"), list(table.key), "left").select(
        *(
            name if name in updates.columns else f"stored.{name}"
            for name in table.columns
        ),
        "stored",
        "stored_rank",
    )
    effect = f"""CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN {rank} < stored_rank THEN 'stale'
        WHEN struct({", ".join(value_cols)}) <=> stored THEN 'unchanged'
        ELSE 'updated' END"""
    return merged.selectExpr(*table.columns, f"{effect} AS effect")


def upsert(table: KeyedTable, release: Release, updates: DataFrame) -> None:
    """Write the new and changed rows from ``updates``. Stored rows are not shuffled if the table is bucketed by key."""
    table.load(
        release, compute_upsert_effects(table, release.store, updates).where(IS_WRITTEN)
    )


def insert_ignore(
    table: Table, release: Release, rows: DataFrame, key: Sequence[str]
) -> None:
    """Insert the ``rows`` whose key is not in the table yet. Expects one row per ``key``.

    A Bloom filter on the incoming keys drops nearly all other stored rows during the scan. The rest are joined exactly.
    """
    incoming = stage(rows, "offered_rows")
    keys = incoming.select(*key)
    existing_keys = apply_bloom_filter(
        table.scan(release.store, keys).select(*key), keys
    )
    table.load(release, find_new_rows(incoming, existing_keys, key))
    unstage(incoming)


def append_unique_batches(
    table: Table,
    release: Release,
    rows: DataFrame,
    batch_key: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Append distinct ``rows`` in batches by ``batch_key``, rejecting a whole batch if it would duplicate an id.

    Returns each batch's ``offered_rows``, its number of duplicate ids (``clashing_keys``), the lowest of those
    (``first_clash``), and ``refused_id``: the lowest id that is duplicated or already stored, or null if the batch was
    appended. If the table is partitioned by batch, only the files of the incoming batches are opened.
    """
    key = [*batch_key, id_column]
    incoming = stage(rows, "offered_rows")
    counts = incoming.groupBy(*batch_key).agg(*exprs("count(*) AS offered_rows"))
    conflicts = (
        clashing_keys(
            incoming, table.scan(release.store, incoming.select(*batch_key)), key
        )
        .groupBy(*batch_key)
        .agg(
            *exprs(
                "count_if(offers > 1) AS clashing_keys",
                f"min({id_column}) FILTER (WHERE offers > 1) AS first_clash",
                f"min({id_column}) AS refused_id",
            )
        )
    )
    results = stage(
        counts.join(conflicts, list(batch_key), "left").fillna(0, ["clashing_keys"]),
        "batch_verdicts",
    )
    accepted = results.where("refused_id IS NULL").select(*batch_key)
    table.load(release, join_lookup(incoming, accepted, batch_key, "left_semi"))
    unstage(incoming)
    return results
