"""Physical file layouts for table loads, which determine how much data a read by key can skip."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.files import SharedPath, escape_glob
from feedloom.operators.buckets import Buckets
from feedloom.operators.joins import matching
from feedloom.operators.keyed import empty_table
from feedloom.operators.spans import covering_condition
from feedloom.sinks.store import Store
from feedloom.workspace import session_setting

# Write options for copies of raw input. Raw JSON takes about half the space it does with Parquet's default codec.
RAW_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


@dataclass(frozen=True)
class Layout:
    """Unpartitioned Parquet files in no particular order. Every read scans all files."""

    def write(self, store: Store, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def scan(
        self, store: Store, paths: Sequence[str], schema: str, keys: DataFrame | None
    ) -> DataFrame:
        """Read the loads at ``paths``. If ``keys`` is given, return at least the matching rows."""
        return store.spark.read.schema(schema).parquet(*paths)

    def matching(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter the scanned ``rows`` to exactly those that match ``keys``."""
        return matching(rows, keys)


@dataclass(frozen=True)
class PartitionedLayout(Layout):
    """Files partitioned by the integer ``columns``, then by shop group.

    A read by key prunes other partitions without listing or opening them. The number of shop groups is fixed, and
    ``columns`` must have low cardinality within a load to avoid small files.

    With a ``bucket_key``, partitions are also bucketed and sorted by it. Stored rows are then merged, and joined to
    incoming rows, without being shuffled. A large shop is spread over all buckets, provided the key is more granular
    than the shop. A ``sort_key`` only sorts the files. Either key consists of the shop and an integer id, and lets a
    read by that key skip the Parquet pages, of ``page_rows`` rows each, outside the requested ranges.
    """

    columns: Sequence[str] = ()
    bucket_key: Sequence[str] = ()
    sort_key: Sequence[str] = ()
    page_rows: int = 1024

    def write(self, store: Store, df: DataFrame, path: str) -> None:
        rows, partition_cols = self._placed(store, df)
        options = {"parquet.page.row.count.limit": self.page_rows}
        if buckets := self._buckets(store):
            buckets.write(
                rows.repartition(buckets.count, *buckets.key),
                path,
                partition_cols,
                **options,
            )
        else:
            sorted_rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *self.sort_key
            )
            sorted_rows.write.options(**options).partitionBy(*partition_cols).parquet(
                path
            )

    def scan(
        self, store: Store, paths: Sequence[str], schema: str, keys: DataFrame | None
    ) -> DataFrame:
        loads_glob = _glob_alternatives(
            path.removeprefix(f"{store.folder}/") for path in paths
        )
        pattern = "/".join(
            [escape_glob(store.folder), loads_glob, *self._folders_of(store, keys)]
        )
        if not any(SharedPath(store.spark, pattern).matches()):
            return empty_table(store.spark, schema)
        if buckets := self._buckets(store):
            rows = buckets.read(store.spark, pattern, schema)
        else:
            rows = store.spark.read.schema(schema).parquet(pattern)
        sort_cols = self.bucket_key or self.sort_key
        if sort_cols and keys is not None and set(sort_cols) <= set(keys.columns):
            return rows.where(covering_condition(keys, *sort_cols))
        return rows

    def matching(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        if set(keys.columns) != set(self.bucket_key):
            return matching(rows, keys)
        return rows.join(keys, list(self.bucket_key), "left_semi").select(*rows.columns)

    def _placed(self, store: Store, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return ``df`` with its partition columns added, and the names of those columns."""
        partition_exprs = dict(self._levels(store).values())
        return df.selectExpr(
            "*", *(f"{expr} AS {alias}" for alias, expr in partition_exprs.items())
        ), list(partition_exprs)

    def _buckets(self, store: Store) -> Buckets | None:
        return (
            Buckets(self.bucket_key, store.spread["buckets"])
            if self.bucket_key
            else None
        )

    def _levels(self, store: Store) -> dict[str, tuple[str, str]]:
        """Map each source column to the name and SQL expression of its partition column."""
        shop_group = f"pmod(xxhash64(bigint(shop_id)), {store.spread['shop_groups']})"
        return {name: (f"of_{name}", name) for name in self.columns} | {
            "shop_id": ("shop_group", shop_group)
        }

    def _folders_of(self, store: Store, keys: DataFrame | None) -> list[str]:
        """Return a glob pattern for each partition level, pruned by ``keys`` where possible."""
        spec = self._levels(store)
        key_cols = [] if keys is None else keys.columns
        agg_exprs = [
            f"collect_set({expr}) AS {alias}"
            for name, (alias, expr) in spec.items()
            if name in key_cols
        ]
        values = keys.selectExpr(*agg_exprs).first().asDict() if agg_exprs else {}
        return [
            f"{alias}={_glob_alternatives(values[alias]) if alias in values else '*'}"
            for alias, _ in spec.values()
        ]


class ArchiveLayout(PartitionedLayout):
    """A partitioned layout for large raw rows. Each task writes rows as it reads them, without a shuffle or sort."""

    def write(self, store: Store, df: DataFrame, path: str) -> None:
        rows, partition_cols = self._placed(store, df)
        # Spark falls back to sorting as soon as this many files are open.
        max_writers = store.spread["shop_groups"] + 1
        with session_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(max_writers),
        ):
            rows.write.options(**RAW_WRITE_OPTIONS).partitionBy(
                *partition_cols
            ).parquet(path)


@dataclass(frozen=True)
class SortedLayout(Layout):
    """Files range-partitioned and sorted by ``order``, so range scans can skip data using Parquet statistics."""

    order: Sequence[str]
    row_group_bytes: int = 16 << 20
    page_rows: int = 1024

    def write(self, store: Store, df: DataFrame, path: str) -> None:
        options = {
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.row.count.limit": self.page_rows,
        }
        df.repartitionByRange(*self.order).sortWithinPartitions(
            *self.order
        ).write.options(**options).parquet(path)


def _glob_alternatives(names: Iterable[object]) -> str:
    return "{" + ",".join(map(str, names)) + "}"
