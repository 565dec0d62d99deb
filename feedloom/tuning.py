"""Session settings that limit the workload per task. They never affect results."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

BLOCK_LINES = "spark.feedloom.blockLines"
TASK_ROWS = "spark.feedloom.taskRows"
SCANNED_IMAGES = "spark.feedloom.scannedPictures"
FILTER_BYTES = "spark.feedloom.filterBytes"
DECOMPRESSED_BYTES = "spark.feedloom.inflatedBytes"
TABLE_BUCKETS = "spark.feedloom.tableBuckets"
SHOP_GROUPS = "spark.feedloom.shopGroups"
SHARED_WRITES = "spark.feedloom.sharedWrites"


def block_lines(spark: SparkSession) -> int:
    """Return the maximum number of lines per block when assigning owners within an export file."""
    return int(spark.conf.get(BLOCK_LINES, "32768"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of an ordered group, such as a shop's feed, that one task may process."""
    return int(spark.conf.get(TASK_ROWS, "100000"))


def get_max_scanned_images(spark: SparkSession) -> int:
    """Return the maximum number of a product's images that are scanned linearly per variant. The rest are indexed."""
    return int(spark.conf.get(SCANNED_IMAGES, "128"))


def get_max_bloom_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a Bloom filter that is sent to every task."""
    return int(spark.conf.get(FILTER_BYTES, str(32 << 20)))


def get_max_decompressed_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed bytes of a gzip file to decode in the same task that decompresses it."""
    return int(spark.conf.get(DECOMPRESSED_BYTES, str(512 << 20)))


def get_table_partitioning(spark: SparkSession) -> dict[str, int]:
    """Return the number of buckets and shop groups used to partition the tables of a new store."""
    return {
        "buckets": int(
            spark.conf.get(TABLE_BUCKETS, str(spark.sparkContext.defaultParallelism))
        ),
        "shop_groups": int(spark.conf.get(SHOP_GROUPS, "8")),
    }


def shared_writes(spark: SparkSession) -> bool:
    """Return whether multiple tasks may write to different byte ranges of one file on a mounted filesystem.

    This is opt-in on a cluster: a mounted object store looks like a disk but would keep only one task's writes.
    """
    return spark.conf.get(SHARED_WRITES, str(is_local_mode(spark))).lower() == "true"


def is_local_mode(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Scale the partition count with ``row_count`` up to the shuffle partition count, with at least one per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(math.ceil(row_count / get_max_task_rows(spark)), shuffle_partitions),
    )


def count_scan_partitions(df: DataFrame) -> int:
    """Return the number of partitions Spark uses to scan ``df``."""
    return df.select().rdd.getNumPartitions()
