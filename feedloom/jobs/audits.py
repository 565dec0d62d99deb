"""Data quality audits of the raw export files: contents, errors and completeness."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog.categories import decode_nodes
from feedloom.functions.gid import gid_id, gid_type
from feedloom.functions.sql import exprs, literal, lookup, struct
from feedloom.functions.text import ascii_lower
from feedloom.operators.joins import matching
from feedloom.operators.keyed import union_all
from feedloom.sinks.quarantine import write_quarantine
from feedloom.sinks.store import Store
from feedloom.sources import formats
from feedloom.sources.decode import UNKNOWN
from feedloom.sources.exports import (
    BROKEN_TEXT_EXPR,
    FILE_KEY,
    LINE_KEY,
    Export,
    is_of_kind,
    load_export,
)
from feedloom.sources.tables import Tables, read_table, open_tables
from feedloom.sources.verdicts import check_completeness, check_integrity
from feedloom.workspace import run_concurrently, frees_stages


def _read_export(
    spark: SparkSession,
    data_dir: str,
    export: formats.ExportFormat,
    keep: Sequence[str] = (),
) -> Export:
    return load_export(
        read_table(spark, data_dir, export.table), export, {}, audited=True, keep=keep
    )


def _read_exports(
    spark: SparkSession,
    data_dir: str,
    export_formats: Sequence[formats.ExportFormat],
    keep: Sequence[str] = (),
) -> list[Export]:
    return run_concurrently(
        spark,
        [
            partial(_read_export, spark, data_dir, export, keep)
            for export in export_formats
        ],
    )


def _source_table_expr(export: Export) -> str:
    return f"'{export.format.table}' AS source_table"


@frees_stages
def line_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the malformed and orphaned lines of the five exports, with a rejection reason for each.

    The full line text is written to the quarantine but omitted from the result.
    """
    with Store(spark, out_dir).publish("quarantine") as release:
        rejects = write_quarantine(
            release,
            _read_exports(spark, data_dir, formats.CATALOG_FORMATS, [BROKEN_TEXT_EXPR]),
        )
    return rejects.drop("line_text")


def line_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record line in the product files with its kind and the product and variant in scope at that line."""
    lines = _read_export(spark, data_dir, formats.PRODUCTS).lines
    records = lines.where(is_of_kind(formats.PRODUCTS.kinds))
    return records.select(*LINE_KEY, "kind", "record_id", "product_id", "variant_id")


def parent_link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misattributed child lines, whose positional owner differs from their declared parent."""
    nested_formats = [export for export in formats.CATALOG_FORMATS if export.nesting]
    parent_exprs = [
        f"{gid_type('parent_gid')} AS parent_type",
        f"{gid_id('parent_gid')} AS named_id",
    ]

    def build_when_clause(kind: formats.Kind) -> str:
        owner = struct(
            owner_type=literal(kind.name.lower()), owner_id=f"{kind.column}_id"
        )
        return f"WHEN {kind.column}_id IS NOT NULL THEN {owner}"

    def extract_links(export: Export) -> DataFrame:
        child_kinds = [kind for kind in export.format.kinds if kind.owners]
        owner = lookup(
            "kind",
            {
                kind.name: f"CASE {' '.join(map(build_when_clause, kind.owners))} END"
                for kind in child_kinds
            },
        )
        return export.records(*child_kinds).selectExpr(
            _source_table_expr(export),
            *LINE_KEY,
            f"inline(array({owner}))",
            f"{ascii_lower('parent_type')} AS named_type",
            "named_id",
        )

    links = union_all(
        map(extract_links, _read_exports(spark, data_dir, nested_formats, parent_exprs))
    )
    return links.where("owner_id != named_id OR owner_type != named_type")


@frees_stages
def file_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each file passes strict validation and, if not, its first failing line.

    Accepted files are published in full under their table names, along with the shops and their tax countries, so
    the release directory can be used as the input directory for any feed.
    """
    tables = open_tables(spark, data_dir)
    with Store(spark, out_dir).publish("accepted_files") as release:
        verdicts = release.write(
            "verdicts", validate_files(spark, tables, formats.CATALOG_FORMATS)
        )
        outputs = {
            export.table: filter_accepted_lines(tables, verdicts, export.table)
            for export in formats.CATALOG_FORMATS
        }
        outputs |= {name: tables(name) for name in ("shops", "tax_countries")}
        run_concurrently(
            spark,
            [
                partial(release.write, f"{name}.parquet", df)
                for name, df in outputs.items()
            ],
        )
    return verdicts


def filter_accepted_lines(tables: Tables, verdicts: DataFrame, name: str) -> DataFrame:
    """Filter the raw lines of table ``name`` to the files marked as accepted in ``verdicts``."""
    return matching(
        tables(name),
        verdicts.where(f"accepted AND source_table = '{name}'").select(*FILE_KEY),
    )


def validate_files(
    spark: SparkSession, tables: Tables, export_formats: Sequence[formats.ExportFormat]
) -> DataFrame:
    """Return each file's line and error counts, ``accepted`` flag and first error."""
    tasks = [
        partial(load_export, tables(export.table), export, {}, audited=True, keep=())
        for export in export_formats
    ]
    return check_integrity(spark, run_concurrently(spark, tasks))


def file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each download's line count with the platform's to catch truncated files that would shrink a feed."""
    lines = union_all(
        read_table(spark, data_dir, export.table).selectExpr(
            *LINE_KEY, f"'{export.data_type}' AS data_type"
        )
        for export in (*formats.CATALOG_FORMATS, formats.PRICES)
    )
    return check_completeness(lines, read_table(spark, data_dir, "export_polls"))


def pull_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products, variants, warnings and errors in each shop's product and category pulls."""
    lines = _read_export(spark, data_dir, formats.PRODUCTS).lines
    nodes = decode_nodes(read_table(spark, data_dir, "category_nodes")).selectExpr(
        "shop_id",
        "node_id",
        f"'{formats.VARIANT.name}' AS kind",
        "IF(variant_id IS NULL, 'bad_gid', NULL) AS reason",
    )
    records = union_all(
        df.selectExpr("shop_id", f"'{module}' AS module", "kind", "reason")
        for module, df in {"products": lines, "categories": nodes.distinct()}.items()
    )
    return records.groupBy("shop_id", "module").agg(
        *exprs(
            f"count_if(kind = '{formats.PRODUCT.name}') AS product_count",
            f"count_if(kind = '{formats.VARIANT.name}' AND reason IS NULL) AS variant_count",
            f"count_if(kind = '{UNKNOWN}') AS warning_count",
            "count(reason) AS error_count",
        )
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products and variants, and count the dropped copies that differ from the retained record."""
    kinds = (formats.PRODUCT, formats.VARIANT)
    digest = "unhex(sha2(line_text, 256)) AS digest"
    raw_lines = read_table(spark, data_dir, formats.PRODUCTS.table)
    export = load_export(
        raw_lines, formats.PRODUCTS, dict.fromkeys(kinds, ()), keep=[digest]
    )
    record_key = ["shop_id", "kind", "record_id"]
    return (
        export.records(*kinds)
        .groupBy("digest", *record_key)
        .agg(*exprs("count(*) AS lines", "min(struct(file_id, line_no)) AS first_line"))
        .groupBy(*record_key)
        .agg(
            *exprs(
                "sum(lines) AS copies",
                "min_by(lines, first_line) AS alike",
                "min(first_line) AS kept",
            )
        )
        .where("copies > 1")
        .selectExpr(
            *record_key,
            "copies",
            "copies - alike AS differing_copies",
            "kept.file_id AS kept_file_id",
            "kept.line_no AS kept_line_no",
        )
    )
