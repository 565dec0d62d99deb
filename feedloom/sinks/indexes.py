"""Stored tables sorted by id, so lookups and pagination scan only the ranges they need."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.catalog.keys import SHOP_KEY
from feedloom.functions.sql import exprs
from feedloom.operators.joins import join_lookup, matching
from feedloom.operators.keyed import union_all
from feedloom.operators.ordered import ordered_groups
from feedloom.sinks.store import Release, Store
from feedloom.sinks.tables import ShopTable
from feedloom.workspace import stage

# Maximum number of ranges pushed down to the Parquet reader. Beyond this they are merged, which only costs extra I/O.
MAX_SPANS = 64


@dataclass(frozen=True, kw_only=True)
class IndexTable(ShopTable):
    """A table sorted by shop and ``id_column``. It must be loaded only with :meth:`replace`."""

    def lookup(self, store: Store, ids: DataFrame) -> DataFrame:
        """Return the rows whose shop and id appear in ``ids``."""
        ranges = ids.selectExpr(
            "shop_id", f"{self.id_column} AS low", f"{self.id_column} AS high"
        )
        candidates = self._read_spans(
            store,
            ranges,
            lambda low, high: f"{self.id_column} BETWEEN {low} AND {high}",
        )
        return matching(candidates, ids.select("shop_id", self.id_column))

    def _read_spans(
        self,
        store: Store,
        ranges: DataFrame,
        build_predicate: Callable[[int, int], str],
    ) -> DataFrame:
        """Read at least the current rows matching the predicate for one of their shop's (``low``, ``high``) ranges."""
        # Null-id marker rows identify a shop's latest load, even if that load no longer contains the requested rows.
        predicates = [
            f"shop_id BETWEEN {min_shop} AND {max_shop} AND ({self.id_column} IS NULL OR {build_predicate(low, high)})"
            for min_shop, max_shop, low, high in _coarsen_spans(ranges.dropna())
        ]
        loads = self.scan(store).where(" OR ".join(predicates) or "false")
        return self._current(store, loads).where(f"{self.id_column} IS NOT NULL")


@dataclass(frozen=True, kw_only=True)
class PagedTable(IndexTable):
    """An index of positive, unique ids. Adds a per-shop row number (``place``) and ``previous_id`` (0 if none)."""

    def replace(self, release: Release, rows: DataFrame, shops: DataFrame) -> None:
        ordered = ordered_groups(rows, SHOP_KEY, [self.id_column])
        lagged = (
            ordered.numbered("place").with_previous([self.id_column], "previous").rows
        )
        previous_id = f"coalesce(previous.{self.id_column}, 0) AS previous_id"
        super().replace(release, lagged.selectExpr("*", previous_id), shops)

    def pages(self, store: Store, cursors: DataFrame) -> DataFrame:
        """Join each cursor to the ``page_size`` rows following its ``after_id``, numbered from 1 as ``page_place``.

        A page starts at the one row with ``previous_id <= after_id < id``. Both columns increase monotonically, so
        the reader can skip data on both sides of that row. The rest of the page is then a range of row numbers.
        """
        starts = self._first_places(
            store, cursors.select("shop_id", "after_id").dropna().distinct()
        )
        requests = stage(
            join_lookup(
                cursors.where("page_size > 0"), starts, ["shop_id", "after_id"], "inner"
            ),
            "page_starts",
        )
        ranges = requests.selectExpr(
            "shop_id", "first_place AS low", "first_place + page_size - 1 AS high"
        )
        rows = self._read_spans(
            store, ranges, lambda low, high: f"place BETWEEN {low} AND {high}"
        )
        exploded = requests.selectExpr(
            "*", "explode(sequence(1, int(page_size))) AS page_place"
        )
        positions = exploded.selectExpr(
            "* EXCEPT (first_place)", "first_place + page_place - 1 AS place"
        )
        # Spark estimates exploded rows at their input size, and would collect every page on the driver to broadcast.
        return join_lookup(positions.hint("merge"), rows, ["shop_id", "place"], "inner")

    def _first_places(self, store: Store, cursors: DataFrame) -> DataFrame:
        """Find each cursor's first row number with an as-of join: union, sort by id per shop, then forward-fill."""
        ranges = cursors.selectExpr(
            "shop_id", "greatest(after_id, 0) AS low", "greatest(after_id, 0) AS high"
        )
        candidates = self._read_spans(
            store,
            ranges,
            lambda low, high: f"previous_id <= {high} AND {self.id_column} > {low}",
        )
        rows = candidates.selectExpr(
            "shop_id",
            "previous_id AS point",
            f"struct(place, {self.id_column} AS id) AS row",
        )
        points = union_all(
            [rows, cursors.selectExpr("*", "greatest(after_id, 0) AS point")]
        )
        filled = (
            ordered_groups(points, SHOP_KEY, ["point", "after_id"])
            .with_latest("row", "next")
            .rows
        )
        return filled.where("next.id > after_id").selectExpr(
            "shop_id", "after_id", "next.place AS first_place"
        )


def _coarsen_spans(ranges: DataFrame) -> list[tuple[int, int, int, int]]:
    """Return at most ``MAX_SPANS`` shop and value bounds covering ``ranges``: exact, else per shop, else global."""
    bound_exprs = exprs(
        "min(shop_id) AS first",
        "max(shop_id) AS last",
        "min(low) AS lowest",
        "max(high) AS highest",
    )
    for group_key in (["shop_id", "low", "high"], SHOP_KEY, []):
        bounds = (
            ranges.groupBy(*group_key)
            .agg(*bound_exprs)
            .drop(*group_key)
            .limit(MAX_SPANS + 1)
            .collect()
        )
        if len(bounds) <= MAX_SPANS:
            break
    return bounds
