"""Write many delimited feeds at once, each with its own header, dialect and row order.

Each feed is a single file, regardless of size. Large feeds are range-partitioned, then sorted, serialized and
compressed in parallel; only the resulting bytes are concatenated.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedloom.files import SharedPath
from feedloom.functions.sql import dataclass_to_struct, exprs, literal, string_array
from feedloom.functions.text import or_empty
from feedloom.operators.joins import join_lookup
from feedloom.operators.ordered import ordered_groups
from feedloom.sinks.concatenate import file_writer
from feedloom.sinks.delimited import (
    CSV,
    Dialect,
    fixed_record_text,
    mixed_record_text,
    record_text,
)
from feedloom.sinks.store import Release, Store
from feedloom.sinks.tables import ShopTable
from feedloom.sources.jsonl import read_numbered_lines
from feedloom.tuning import estimate_num_partitions, get_max_task_rows
from feedloom.workspace import run_concurrently, stage, stage_with_metrics

FEED_FILES = "feeds"

# Location of each shop's current feed. This is the entry point for consumers.
FEED_INDEX = ShopTable(
    name="feed_index",
    schema="""shop_id BIGINT, folder STRING, file STRING, row_count BIGINT, header ARRAY<STRING>,
        compressed BOOLEAN, request_id BIGINT""",
    id_column="folder",
)


class Feeds:
    """Feeds that are ready to be written, one for each value of ``key``.

    ``layouts`` has one row per feed with its ``row_count``, ``header``, ``dialect`` and ``compressed``. ``cells``
    is the SQL for a row's string array, and ``order`` for its sort keys; both may reference layout columns.
    ``sparse_cells`` is SQL for additional cells as an array of ``slot`` and ``text``, which may omit empty ones. The
    layout must then provide the ``slots`` of ``cells``, where a null is a placeholder for each run of sparse columns.
    ``cell_named`` returns the SQL for one cell by column name, which is cheaper when all feeds share a header.
    """

    def __init__(
        self,
        rows: DataFrame,
        layouts: DataFrame,
        cells: str,
        order: Sequence[str],
        key: Sequence[str] = ("shop_id",),
        *,
        sparse_cells: str | None = None,
        cell_named: Callable[[str], str] | None = None,
    ):
        self.rows = rows
        self._cells, self._key = cells, key
        self.layouts, (self._total, self._largest, compressed, dialect, header) = (
            stage_with_metrics(
                layouts.selectExpr("*", "size(header) AS width"),
                "feed_layouts",
                "coalesce(sum(row_count), 0)",
                "coalesce(max(row_count), 0)",
                *(
                    f"IF(min({name}) = max({name}), min({name}), NULL)"
                    for name in ("compressed", "dialect", "header")
                ),
            )
        )
        # If all feeds share a dialect, inline it as a constant, which makes escaping about three times cheaper.
        dialect_expr = dataclass_to_struct(Dialect(*dialect)) if dialect else "dialect"
        self._file_name = _file_name(dialect_expr)
        self._compressed = compressed
        row_text = record_text(cells, dialect_expr)
        if sparse_cells:
            row_text = mixed_record_text(
                cells, "slots", sparse_cells, "width", dialect_expr
            )
        records = self._laid_out_rows()
        if dialect and header and cell_named:
            row_text = fixed_record_text(
                [cell_named(name) for name in header], Dialect(*dialect)
            )
            if compressed is not None:
                records = rows.selectExpr("*", f"{compressed} AS compressed")
        # The header is an extra record with a null sort key (``place``), so it sorts first.
        with_sort_key = records.selectExpr("*", f"struct({', '.join(order)}) AS place")
        self._records = with_sort_key.unionByName(
            self.layouts, allowMissingColumns=True
        )
        self._text = f"IF(place IS NULL, {record_text('header', dialect_expr)}, {row_text}) AS record_text"

    def cells(self) -> DataFrame:
        """Return each row's feed key and output ``cells``."""
        return self._laid_out_rows().selectExpr(*self._key, f"{self._cells} AS cells")

    def numbered_texts(self) -> DataFrame:
        """Return every record as ``record_text`` with its ``record_no``; 0 is the header.

        Subsequent writes reuse this text instead of serializing the records again.
        """
        file_name_expr = f"{self._file_name} AS file_name"
        serialized = self._records.selectExpr(
            *self._key, "place", "compressed", file_name_expr, self._text
        )
        ordered = ordered_groups(serialized, self._key, ["place"])
        self._records, self._text, self._file_name = (
            ordered.rows,
            "record_text",
            "file_name",
        )
        return ordered.numbered("line_no").rows.selectExpr(
            *self._key, "line_no - 1 AS record_no", "record_text"
        )

    def write(self, release: Release, shops: DataFrame | None = None) -> None:
        """Add the feed files to ``release`` and point the feed index at them.

        Any of ``shops`` without a new feed is removed from the index, so withdrawn rows do not stay published.
        """
        spark = self.rows.sparkSession
        path = release.add(FEED_FILES)
        SharedPath(spark, path).create_folder()
        folder = ", ".join(
            [literal(path), *(f"'/{name}=', url_encode({name})" for name in self._key)]
        )
        file = f"concat({folder}, '/', {_file_name('dialect')}) AS file"
        entries = self.layouts.selectExpr("*", f"concat({folder}) AS folder", file)
        update_index = partial(
            FEED_INDEX.replace, release, entries, entries if shops is None else shops
        )
        run_concurrently(spark, [partial(self._write_files, path), update_index])

    def publish(self, store: Store, shops: DataFrame | None = None) -> DataFrame:
        """:meth:`write` the feeds as a separate release and return the rows written."""
        with store.publish(FEED_FILES) as release:
            self.write(release, shops)
        return self.rows

    def _laid_out_rows(self) -> DataFrame:
        return join_lookup(self.rows, self.layouts.drop("header"), self._key)

    def _write_files(self, folder: str) -> None:
        """Write the feed files, serializing after the shuffle because sampling range bounds rereads the input."""
        spark = self.rows.sparkSession
        key = self._key
        order = ("file", "place")
        path_segments = [*(f"url_encode({name})" for name in key), self._file_name]
        records = self._records.selectExpr(
            "*", f"concat_ws('/', {', '.join(path_segments)}) AS file"
        )

        def get_output_path(file: str) -> str:
            *values, name = file.split("/")
            return "/".join(
                [
                    folder,
                    *(
                        f"{column}={value}"
                        for column, value in zip(key, values, strict=True)
                    ),
                    name,
                ]
            )

        with file_writer(spark, f"{folder}/_parts", get_output_path) as writer:
            is_split = writer.joins_parts and self._largest > get_max_task_rows(spark)
            num_tasks = estimate_num_partitions(spark, self._total)
            for compressed in (
                (False, True) if self._compressed is None else (self._compressed,)
            ):
                subset = records.where(f"compressed = {compressed}")
                partitioned = (
                    subset.repartitionByRange(num_tasks, *order)
                    if is_split
                    else subset.repartition(num_tasks, "file")
                )
                serialized = partitioned.sortWithinPartitions(*order).selectExpr(
                    "file", self._text
                )
                writer.write(serialized, compressed=compressed, is_cut=is_split)


def _file_name(dialect: str) -> str:
    return rf"concat(IF({dialect}.delimiter = '\t', 'feed.tsv', 'feed.csv'), IF(compressed, '.gz', ''))"


def count_rows(rows: DataFrame, key: Sequence[str] = ("shop_id",)) -> DataFrame:
    return rows.groupBy(*key).agg(*exprs("count(*) AS row_count"))


def uniform_feeds(
    rows: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    dialect: Dialect = CSV,
    *,
    key: Sequence[str] = ("shop_id",),
    shops: DataFrame | None = None,
) -> Feeds:
    """Build feeds that share the same ``columns`` of ``rows``. Each of ``shops`` gets one even if it has no rows."""
    staged = stage(rows, "feed_rows")
    counts = count_rows(staged, key)
    if shops is not None:
        counts = (
            shops.select(*key)
            .distinct()
            .join(counts, list(key), "full")
            .fillna(0, ["row_count"])
        )
    layouts = counts.selectExpr(
        "*",
        f"{string_array(columns)} AS header",
        f"{dataclass_to_struct(dialect)} AS dialect",
        "false AS compressed",
    )
    cells = f"array({', '.join(map(or_empty, columns))})"
    return Feeds(staged, layouts, cells, order, key, cell_named=or_empty)


def read_feed_lines(release: Release) -> DataFrame:
    """Read the physical lines of each shop's feed file in ``release``, numbered from 0."""
    lines = read_numbered_lines(
        release.store.spark, release.path(FEED_FILES), "shop_id BIGINT", ["shop_id"]
    )
    return lines.selectExpr(
        "shop_id", "line_no - 1 AS record_no", "line_text AS record_text"
    )
