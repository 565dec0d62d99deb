"""Incrementally updated tables in a store, with one load per release.

Each load writes only its own rows, so its cost scales with the size of the change rather than the table. Loads are
merged on read. To limit read amplification, small recent loads are periodically compacted into one. A large older
load is not rewritten until the loads after it add up to at least its size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedloom.files import SharedPath
from feedloom.functions.sql import exprs
from feedloom.operators.joins import matching
from feedloom.operators.keyed import empty_table, keep_last
from feedloom.sinks.layouts import Layout
from feedloom.sinks.store import Release, Store


def count_base_loads(sizes: Sequence[int]) -> int:
    """Count the oldest loads that are each larger than all later loads combined. The latest is never counted."""
    return next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 1,
    )


@dataclass(frozen=True, kw_only=True)
class Table:
    """An append-only table. Readers merge at most ``max_loads`` loads."""

    name: str
    schema: str
    max_loads: int = 32
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest release. If ``keys`` is given, merge only the rows matching its columns."""
        loads = self.scan(store, keys)
        return self._current(
            store, loads if keys is None else self.layout.matching(loads, keys)
        )

    def scan(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        """Return the unmerged rows of all loads. The layout may prune files that contain none of the given ``keys``."""
        return self._scan(store, store.paths(self.name), keys)

    def load(self, release: Release, rows: DataFrame) -> None:
        """Load ``rows`` into the table as part of ``release``, compacting once ``max_loads`` is reached."""
        store = release.store
        release_no_expr = f"{release.number} AS release_no"
        new_load = rows.to(StructType.fromDDL(self.schema)).selectExpr(
            "*", release_no_expr
        )
        paths = store.paths(self.name)
        if len(paths) < self.max_loads:
            self.layout.write(store, self._reduce(new_load), release.add(self.name))
            return
        num_base_loads = count_base_loads(
            [SharedPath(store.spark, path).size() for path in paths]
        )
        compacted = self._merge(
            self._scan(store, paths[num_base_loads:]).union(new_load)
        ).selectExpr("* EXCEPT (release_no)", release_no_expr)
        self.layout.write(store, compacted, release.add(self.name, restates=True))
        release.spared[self.name] = num_base_loads

    def _scan(
        self, store: Store, paths: list[str], keys: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, release_no INT"
        return (
            self.layout.scan(store, paths, schema, keys)
            if paths
            else empty_table(store.spark, schema)
        )

    def _current(self, store: Store, loads: DataFrame) -> DataFrame:
        return (self._merge(loads) if len(store.paths(self.name)) > 1 else loads).drop(
            "release_no"
        )

    def _reduce(self, load: DataFrame) -> DataFrame:
        """Reduce a single load to the rows that need to be stored."""
        return load

    def _merge(self, loads: DataFrame) -> DataFrame:
        """Merge the rows of multiple loads into the current state."""
        return loads


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A table into which each load is upserted.

    For each ``key``, the entire row that ranks highest by the ``precedence`` expressions is kept, with ties going
    to the latest load. When ``precedence`` is set, loads are idempotent and may arrive out of order.
    """

    key: Sequence[str]
    precedence: Sequence[str] = ()

    def _reduce(self, load: DataFrame) -> DataFrame:
        return self._merge(load)

    def _merge(self, loads: DataFrame) -> DataFrame:
        return keep_last(loads, self.key, [*self.precedence, "release_no"])


@dataclass(frozen=True, kw_only=True)
class CounterTable(Table):
    """A table of counters. Each load has one row per ``key``, whose other columns increment the stored values."""

    key: Sequence[str]

    def _merge(self, loads: DataFrame) -> DataFrame:
        sum_exprs = [
            f"sum({name}) AS {name}"
            for name in loads.drop(*self.key, "release_no").columns
        ]
        return (
            loads.groupBy(*self.key)
            .agg(*exprs(*sum_exprs, "max(release_no) AS release_no"))
            .select(*loads.columns)
        )


@dataclass(frozen=True, kw_only=True)
class ShopTable(Table):
    """A table in which each load overwrites all rows for its shops, or for a finer-grained ``owner`` key.

    ``id_column`` is never null in a data row.
    """

    id_column: str
    owner: Sequence[str] = ("shop_id",)

    def read(self, store: Store, keys: DataFrame | None = None) -> DataFrame:
        return super().read(store, keys).where(f"{self.id_column} IS NOT NULL")

    def replace(self, release: Release, rows: DataFrame, shops: DataFrame) -> None:
        """Load ``rows`` plus a null-id tombstone for each of ``shops``, so shops with no new rows are cleared."""
        self.load(
            release,
            rows.unionByName(
                shops.select(*self.owner).distinct(), allowMissingColumns=True
            ),
        )

    def _merge(self, loads: DataFrame) -> DataFrame:
        latest_releases = loads.groupBy(*self.owner).agg(
            *exprs("max(release_no) AS release_no")
        )
        # Collects at most ``max_loads`` values, which let the scan skip fully superseded loads.
        active_release_nos = [
            row.release_no
            for row in latest_releases.select("release_no").distinct().collect()
        ]
        return matching(
            loads.where(loads["release_no"].isin(active_release_nos)), latest_releases
        )
