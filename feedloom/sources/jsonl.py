"""Read text files with line numbers that do not depend on how Spark splits the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.files import SharedPath
from feedloom.functions.sql import exprs
from feedloom.operators.keyed import empty_table
from feedloom.tuning import get_max_decompressed_bytes
from feedloom.workspace import stage, stage_with_metrics

# Part files sort by stem length, then name, so that part-9 precedes part-10. Splits within a file sort by offset.
_SPLIT_KEY = """struct(
    length(substring_index(_metadata.file_name, '.', 1)) AS stem_length,
    _metadata.file_name,
    _metadata.file_block_start)"""
# This many splits cover over 100 TB of text, but their line number offsets take only tens of megabytes.
_MAX_BROADCAST_SPLITS = 1 << 20


def read_export_files(
    spark: SparkSession,
    folder: str,
    *,
    by_country: bool = False,
    shop_id: int | None = None,
) -> DataFrame:
    """Read the plain or gzipped JSON Lines files in ``<folder>/shop_id=<shop>/file_id=<export>/`` as raw lines.

    Price exports have an extra ``country=<code>`` partition level between the two. If ``shop_id`` is given, only that
    shop's files are listed and opened.
    """
    partition_schema = (
        "shop_id BIGINT, country STRING, file_id BIGINT"
        if by_country
        else "shop_id BIGINT, file_id BIGINT"
    )
    partition_glob = "*=*" if shop_id is None else f"shop_id={shop_id}"
    return read_numbered_lines(
        spark, folder, partition_schema, ["shop_id", "file_id"], partition_glob
    )


def read_numbered_lines(
    spark: SparkSession,
    folder: str,
    partition_schema: str,
    document_key: Sequence[str],
    partition_glob: str = "*=*",
) -> DataFrame:
    """Read the documents in a partitioned folder as ``line_text`` with a 1-based ``line_no`` and ``received_at``.

    ``partition_schema`` declares the partition columns, and ``document_key`` lists those that identify a document.
    A document is one file, or several part files in name order. Only top-level folders matching ``partition_glob``
    are read.

    A line's position is the byte offset of its split plus its row index in the task that reads the split sequentially.
    A first pass counts the lines per split, which is enough to convert positions to line numbers, so the text can then
    be read in place. The exception is a gzip file that decompresses to more than one task should handle. Since gzip is
    not splittable, the input is then decompressed once into a staging table that later steps read in parallel.
    """
    if not any(SharedPath(spark, f"{folder}/{partition_glob}").matches()):
        return empty_table(
            spark,
            f"line_text STRING, {partition_schema}, received_at TIMESTAMP, line_no BIGINT",
        )
    reader = spark.read.schema(f"line_text STRING, {partition_schema}").option(
        "basePath", folder
    )
    scanned = _pin_partitions(
        reader.text(f"{folder}/{partition_glob}", lineSep="\n").selectExpr(
            "binary(line_text) AS bytes",
            "* EXCEPT (line_text)",
            "_metadata.file_modification_time AS received_at",
            f"{_SPLIT_KEY} AS split",
            "monotonically_increasing_id() AS scan_no",
        )
    ).selectExpr("*", f"xxhash64({', '.join(document_key)}, split) AS split_id")

    cumulative_line_count = (
        f"sum(line_count) OVER (PARTITION BY {', '.join(document_key)} ORDER BY split)"
    )
    line_offsets, (num_splits, max_gzip_bytes) = stage_with_metrics(
        scanned.groupBy(*document_key, "split", "split_id")
        .agg(
            *exprs(
                "count(*) AS line_count",
                "max(scan_no) AS last_scan_no",
                "sum(length(bytes)) AS size",
            )
        )
        .selectExpr(
            "split_id",
            f"{cumulative_line_count} - last_scan_no AS shift",
            "size",
            "split.file_name",
        ),
        "split_shifts",
        "count(*)",
        "coalesce(max(IF(file_name LIKE '%.gz', size, 0)), 0)",
    )
    if max_gzip_bytes > get_max_decompressed_bytes(spark):
        scanned = stage(scanned, "inflated_lines")
    line_offsets = line_offsets.select("split_id", "shift")
    joined = scanned.join(
        (
            F.broadcast(line_offsets)
            if num_splits <= _MAX_BROADCAST_SPLITS
            else line_offsets
        ),
        "split_id",
    )
    passthrough_cols = "* EXCEPT (bytes, split, split_id, scan_no, shift)"
    return joined.selectExpr(
        "string(bytes) AS line_text", passthrough_cols, "scan_no + shift AS line_no"
    )


def _pin_partitions(df: DataFrame) -> DataFrame:
    """Pin the partitioning of ``df`` so that every query reads the same partitions.

    Spark replans file splits for each query based on its filters and the available cores, whereas an RDD's partitions
    are fixed. This RDD stays in the JVM, is not persisted, and is recomputed from the files if a task is lost.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )
