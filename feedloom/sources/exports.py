"""Load an export: decode its lines once, deduplicate redelivered lines and resolve each child's owner."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.functions.gid import gid_id
from feedloom.functions.sql import exprs, literals, lookup, collect_sorted, struct
from feedloom.operators.carry import forward_fill
from feedloom.operators.joins import join_lookup
from feedloom.operators.keyed import keep_first
from feedloom.sources.decode import Fields, decode, kind_prefilter
from feedloom.sources.formats import COLLECTION, ExportFormat, Kind
from feedloom.tuning import block_lines, count_scan_partitions
from feedloom.workspace import stage

FILE_KEY = ("shop_id", "file_id")
FILE_ORDER = ("file_id", "line_no")
LIST_ORDER = (*FILE_ORDER, "list_place")
LINE_KEY = ("shop_id", *FILE_ORDER)

BROKEN_TEXT_EXPR = "IF(reason IS NULL, NULL, line_text) AS broken_text"


@dataclass(frozen=True)
class ChildList:
    """A per-owner aggregation that collects ``item`` from each ``kind`` line matching ``where``, in file order."""

    kind: Kind
    fields: tuple[str, ...]
    item: str
    where: str = "true"

    @property
    def aggregate(self) -> str:
        return collect_sorted(
            self.item, ["line_no"], where=f"kind = '{self.kind.name}' AND {self.where}"
        )


class FirstChild(ChildList):
    """An aggregation that returns the first matching item, or null, without collecting the full list."""

    @property
    def aggregate(self) -> str:
        return f"min_by({self.item}, IF(kind = '{self.kind.name}' AND {self.where}, line_no, NULL))"


@dataclass(frozen=True)
class Export:
    """The deduplicated lines of one export.

    ``lines`` holds each line's position, ``kind``, ``record_id`` and decoded struct, plus a ``reason`` if it is invalid
    or orphaned. It also has ``<owner>_id`` for each owner kind, and ``<owner>_line`` when owners are assigned by
    position. An owner line is treated as its own owner.
    """

    format: ExportFormat
    raw: DataFrame
    lines: DataFrame

    def records(self, *kinds: Kind) -> DataFrame:
        """Return the valid lines of the given kinds."""
        return self.lines.where(f"{is_of_kind(kinds)} AND reason IS NULL")

    def first_owners(self, kind: Kind) -> DataFrame:
        """Return each id of ``kind`` per shop, with the owner ids from its first occurrence."""
        key, owner_ids = self._identity(kind)
        lines = self.records(kind).select(*key, *owner_ids, *FILE_ORDER)
        return keep_first(lines, key, FILE_ORDER).drop(*FILE_ORDER)

    def first_records(
        self, kind: Kind, child_lists: Mapping[str, ChildList] | None = None
    ) -> DataFrame:
        """Return the first line per shop and id, with its children aggregated into its struct as ``child_lists``."""
        key, owner_ids = self._identity(kind)
        value_cols = [*owner_ids, *FILE_ORDER]
        payload_cols = [kind.column] if kind.column in self.lines.columns else []
        if not child_lists:
            return keep_first(
                self.records(kind).select(*key, *value_cols, *payload_cols),
                key,
                FILE_ORDER,
            )

        owner_expr = f"first(IF(kind = '{kind.name}', struct({', '.join(value_cols + payload_cols)}), NULL), true) AS own"
        owner_fields = (
            self.lines.schema[kind.column].dataType.names if payload_cols else []
        )
        record_expr = struct(
            **{name: f"own.{kind.column}.{name}" for name in owner_fields},
            **{name: name for name in child_lists},
        )
        return (
            self._first_families(kind, [child.kind for child in child_lists.values()])
            .groupBy(*reversed(key))
            .agg(
                *exprs(
                    owner_expr,
                    *(
                        f"{child.aggregate} AS {name}"
                        for name, child in child_lists.items()
                    ),
                )
            )
            .selectExpr(
                *key,
                *(f"own.{name}" for name in value_cols),
                f"{record_expr} AS {kind.column}",
            )
        )

    def under_first_lines(self, children: DataFrame, owner: Kind) -> DataFrame:
        """Keep the ``children`` of the first occurrence of each ``owner`` id, joining on shop, file and owner line."""
        key, _ = self._identity(owner)
        first_lines = keep_first(
            self.records(owner).select(*key, *FILE_ORDER), key, FILE_ORDER
        )
        join_keys = [*FILE_KEY, f"{owner.column}_line"]
        return join_lookup(
            children,
            first_lines.select(*LINE_KEY).toDF(*join_keys),
            join_keys,
            "left_semi",
        ).drop(*join_keys[1:])

    def _first_families(self, kind: Kind, child_kinds: Sequence[Kind]) -> DataFrame:
        """Return the first line of each id, along with its child lines of ``child_kinds``."""
        key, _ = self._identity(kind)
        belongs_to_owner = lookup(
            "kind",
            {child.name: _owned_by(child, kind) for child in child_kinds},
            "true",
        )
        # Spark also applies a rank limit before the shuffle, so duplicates of a hot key do not cause skew.
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(reversed(key))} ORDER BY file_id, {kind.column}_line)"
        ranked = (
            self.records(kind, *child_kinds)
            .where(belongs_to_owner)
            .selectExpr("*", f"{rank_expr} AS copy_no")
        )
        return ranked.where("copy_no = 1")

    def _identity(self, kind: Kind) -> tuple[list[str], list[str]]:
        """Return the key columns of a nesting kind and the id columns of its ancestors."""
        ancestors = self.format.nesting[: self.format.nesting.index(kind)]
        return ["shop_id", f"{kind.column}_id"], [
            f"{owner.column}_id" for owner in ancestors
        ]


def _owned_by(child: Kind, owner: Kind) -> str:
    """Build a predicate for whether a valid ``child`` line belongs to ``owner`` rather than to a closer owner."""
    closer_owners = child.owners[: child.owners.index(owner)]
    return (
        " AND ".join(f"{other.column}_id IS NULL" for other in closer_owners) or "true"
    )


def load_export(
    raw: DataFrame,
    export: ExportFormat,
    fields: Fields,
    *,
    audited: bool = False,
    extras: str | None = None,
    keep: Sequence[str] | None = None,
) -> Export:
    """Decode raw lines into a dedicated staging table and link children to their owners.

    ``fields`` maps each kind the caller reads to its fields. Lines of other kinds are not parsed unless the export
    is ``audited``, in which case every line is retained, including invalid ones. ``extras`` is a SQL expression over
    a raw line that returns additional field names. ``keep`` lists additional select expressions over the decoded lines.
    For an audited export it defaults to ``BROKEN_TEXT_EXPR``, which is needed to quarantine invalid lines.
    """
    if keep is None:
        keep = [BROKEN_TEXT_EXPR] if audited else []
    owners = [owner for kind in fields for owner in kind.owners]
    decoded = decode_in_blocks(
        raw,
        export,
        fields,
        None if audited else {*fields, *owners, *export.nesting},
        extras,
    )
    payload_cols = [
        kind.column for kind in export.kinds if kind.column in decoded.columns
    ]
    columns = [*LINE_KEY, "block", "kind", "reason", "record_id", *payload_cols, *keep]

    if export.nesting:
        lines = assign_owners_by_position(decoded.selectExpr(*columns), export)
    elif COLLECTION in export.kinds:
        collection_ref = f"IF(kind = '{COLLECTION.name}', record_id, {gid_id('parent_gid')}) AS named_id"
        lines = _assign_owners_by_reference(
            _deduplicate_and_stage(decoded.selectExpr(*columns, collection_ref), export)
        )
    else:
        lines = _deduplicate_and_stage(decoded.selectExpr(*columns), export)
    return Export(export, raw, _mark_orphans(lines, export))


def decode_in_blocks(
    raw: DataFrame,
    export: ExportFormat,
    fields: Fields,
    kinds: Collection[Kind] | None,
    extras: str | None = None,
) -> DataFrame:
    """Decode the lines of the given ``kinds`` (all lines if None) and add each line's ``block`` within its file.

    Lines are normally decoded in the scan stage, so only the requested fields are shuffled. If the input has too
    few splits to keep the executors busy, it is repartitioned by block before decoding instead.
    """
    lines = with_block(
        raw.selectExpr(
            *LINE_KEY, "line_text", *([f"{extras} AS extra_names"] if extras else [])
        )
    )
    if kinds is not None:
        lines = lines.where(kind_prefilter(kinds))
    decoded = decode(
        repartition_by_block(lines, count_scan_partitions(raw)), export, fields
    )
    return decoded if kinds is None else decoded.where(is_of_kind(kinds))


def repartition_by_block(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition ``lines`` by block if scanning them in ``num_partitions`` leaves at least half the cores idle."""
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(num_cores, *FILE_KEY, "block")
        if num_partitions * 2 <= num_cores
        else lines
    )


def is_of_kind(kinds: Iterable[Kind]) -> str:
    return f"kind IN ({literals(sorted(kind.name for kind in kinds))})"


def with_block(lines: DataFrame) -> DataFrame:
    """Add a ``block`` column with each line's block number within its file."""
    return lines.selectExpr(
        "*", f"line_no DIV {block_lines(lines.sparkSession)} AS block"
    )


def _deduplicate_and_stage(lines: DataFrame, export: ExportFormat) -> DataFrame:
    return stage(lines.distinct().drop("block"), export.table)


def assign_owners_by_position(lines: DataFrame, export: ExportFormat) -> DataFrame:
    """Forward-fill owners from the nearest preceding line of each nesting kind. A new outer owner resets inner ones."""
    fill_exprs = {
        f"{kind.column}_{suffix}": f"IF(kind = '{kind.name}', {value}, NULL)"
        for kind in export.nesting
        for suffix, value in (("line", "line_no"), ("id", "record_id"))
    }
    if "block" not in lines.columns:
        lines = with_block(lines)
    filled = forward_fill(lines, FILE_KEY, "line_no", fill_exprs, export.table)
    outer, *inner = (kind.column for kind in export.nesting)
    scoped_exprs = {
        column: f"IF({name}_line > {outer}_line, {column}, NULL) AS {column}"
        for name in inner
        for column in (f"{name}_line", f"{name}_id")
    }
    return filled.selectExpr(
        *(scoped_exprs.get(column, column) for column in filled.columns)
    )


def _assign_owners_by_reference(lines: DataFrame) -> DataFrame:
    """Assign each line to the collection it references, if that collection exists in any of its shop's files."""
    collection_ids = lines.where(f"kind = '{COLLECTION.name}'").selectExpr(
        "shop_id", "named_id", "named_id AS collection_id"
    )
    return join_lookup(lines, collection_ids.distinct(), ["shop_id", "named_id"]).drop(
        "named_id"
    )


def _mark_orphans(lines: DataFrame, export: ExportFormat) -> DataFrame:
    orphan_conditions = {
        kind.name: " AND ".join(f"{owner.column}_id IS NULL" for owner in kind.owners)
        for kind in export.kinds
        if kind.owners
    }
    if not orphan_conditions:
        return lines
    reason_expr = (
        f"IF({lookup('kind', orphan_conditions, 'false')}, 'orphan', reason) AS reason"
    )
    return lines.selectExpr(
        *(reason_expr if column == "reason" else column for column in lines.columns)
    )
