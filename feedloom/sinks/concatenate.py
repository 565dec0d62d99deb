"""Write ordered records to single output files on any filesystem that Spark supports.

A file contained in one partition is written once and renamed. How the parts of a larger file are concatenated depends
on the filesystem:

- With native concat support (HDFS relinks blocks), Spark's own writer produces the parts and no data is copied.
- Otherwise, if Arrow supports the filesystem, Arrow writes the parts. On a disk that allows concurrent writes, tasks
  then copy the remaining parts into the first in parallel, each at its offset. Elsewhere, one task per file
  concatenates them with a streaming copy.
- Otherwise, Spark's own writer is used and files are never split into parts.

Byte-level concatenation is also valid for gzip, which allows multiple members in one file.
"""

import gzip
import os
import re
import shutil
import uuid
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession

from feedloom.files import (
    ScratchDirectory,
    SharedPath,
    make_arrow_path_resolver,
    escape_glob,
    opens_in_arrow,
)
from feedloom.tuning import shared_writes

_RENAME_THREADS = 32
_COPY_BUFFER_BYTES = 8 << 20


@dataclass(frozen=True)
class FileWriter(ABC):
    """Writes files to ``scratch`` and moves each to its ``path_of`` destination only once it is complete.

    This makes task failures and retries safe. ``joins_parts`` indicates whether a file may span multiple partitions.
    """

    scratch: str
    path_of: Callable[[str], str]
    joins_parts: bool

    def write(self, records: DataFrame, *, compressed: bool, is_cut: bool) -> None:
        """Write each ``record_text`` and a line feed to its ``file``. Records must be sorted across partitions."""
        self._write(records.select("file", "record_text"), compressed, is_cut)

    @abstractmethod
    def _write(self, records: DataFrame, compressed: bool, is_cut: bool) -> None: ...


@contextmanager
def file_writer(
    spark: SparkSession, scratch: str, path_of: Callable[[str], str]
) -> Iterator[FileWriter]:
    """Yield a writer for the filesystem of ``scratch``, a temporary directory created for the ``with`` block."""
    scratch_dir = ScratchDirectory(spark, scratch)
    supports_concat = scratch_dir.can_join_files()
    if supports_concat or not opens_in_arrow(str(scratch_dir)):
        yield _HadoopWriter(str(scratch_dir), path_of, supports_concat)
    else:
        yield _ArrowWriter(str(scratch_dir), path_of, joins_parts=True)
    scratch_dir.discard()


class _HadoopWriter(FileWriter):
    def _write(self, records: DataFrame, compressed: bool, is_cut: bool) -> None:
        spark = records.sparkSession
        codec = "gzip" if compressed else "none"
        parts_by_file = defaultdict(list)
        records.write.partitionBy("file").text(
            f"{self.scratch}/{codec}", compression=codec, lineSep="\n"
        )
        for part in SharedPath(
            spark, f"{escape_glob(self.scratch)}/{codec}/file=*/part-*"
        ).matches():
            parts_by_file[unquote(part.split("/")[-2].removeprefix("file="))].append(
                part
            )

        def commit_file(file: str) -> None:
            first_part, *other_parts = sorted(parts_by_file[file], key=_part_sort_key)
            merged_path = SharedPath(
                spark, f"{first_part}.whole" if other_parts else first_part
            )
            if other_parts:
                merged_path.join_from([first_part, *other_parts])
            merged_path.rename_to(self.path_of(file))

        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(pool.map(commit_file, parts_by_file))


class _ArrowWriter(FileWriter):
    """Writes through Arrow. Its tasks do not depend on this package, so executors do not need it installed."""

    def _write(self, records: DataFrame, compressed: bool, is_cut: bool) -> None:
        spark = records.sparkSession
        scratch = self.scratch
        path_of = self.path_of
        resolve_path = make_arrow_path_resolver()

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[str, pa.Buffer | bytes]]:
            for batch in batches:
                files = pc.run_end_encode(batch["file"])
                lines = pa.ListArray.from_arrays(
                    [0, *files.run_ends.to_pylist()], batch["line"].cast(pa.string())
                )
                for file, text in zip(
                    files.values.to_pylist(), pc.binary_join(lines, ""), strict=True
                ):
                    yield file, (
                        gzip.compress(text.as_buffer(), 6, mtime=0)
                        if compressed
                        else text.as_buffer()
                    )

        def commit_file(fs: FileSystem, source: str, file: str) -> None:
            _, target = resolve_path(path_of(file))
            fs.create_dir(target.rpartition("/")[0])
            fs.move(source, target)

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Write a partition and commit its complete files. Its first and last files may span other partitions."""
            (fs, folder), parts = resolve_path(scratch), []
            for file, chunks in groupby(encode_chunks(batches), itemgetter(0)):
                parts.append({"file": file, "part": f"{folder}/{uuid.uuid4().hex}"})
                with fs.open_output_stream(parts[-1]["part"], compression=None) as part:
                    part.writelines(data for _, data in chunks)
                    parts[-1]["size"] = part.tell()
            for part in parts:
                if is_cut and part in (parts[0], parts[-1]):
                    yield pa.RecordBatch.from_pylist([part])
                else:
                    commit_file(fs, part["part"], part["file"])

        lines = records.selectExpr("file", r"concat(record_text, '\n') AS line")
        # This collects only the metadata of at most two parts per task, in order.
        pending_parts = lines.mapInArrow(
            write_parts, "file STRING, part STRING, size BIGINT"
        ).collect()
        parts_by_file = {
            file: list(parts)
            for file, parts in groupby(pending_parts, itemgetter("file"))
        }
        merged_paths = {file: parts[0].part for file, parts in parts_by_file.items()}
        if multipart_files := {
            file: parts for file, parts in parts_by_file.items() if len(parts) > 1
        }:
            if scratch.startswith("file:") and shared_writes(spark):
                _extend_first_parts(spark, multipart_files.values())
            else:
                merged_paths |= _stream_together(spark, multipart_files, scratch)
        with ThreadPoolExecutor(_RENAME_THREADS) as pool:
            list(
                pool.map(
                    partial(commit_file, resolve_path(scratch)[0]),
                    merged_paths.values(),
                    merged_paths,
                )
            )


def _extend_first_parts(spark: SparkSession, files: Iterable[Sequence[Row]]) -> None:
    """Append each file's remaining parts to its first part. Fixed write offsets make task retries idempotent."""
    copies = [
        {
            "source": part.part,
            "target": parts[0].part,
            "offset": offset,
            "size": part.size,
        }
        for parts in files
        for part, offset in zip(
            parts[1:], accumulate(part.size for part in parts[:-1]), strict=True
        )
    ]

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for copy in (row for batch in batches for row in batch.to_pylist()):
            with open(copy["source"], "rb") as source, open(
                copy["target"], "r+b"
            ) as target:
                target.seek(copy["offset"])
                # Without a byte-range lock, an NFS client may write back whole pages and overwrite adjacent parts.
                os.lockf(target.fileno(), os.F_LOCK, copy["size"])
                shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
            yield pa.record_batch({"size": [copy["size"]]})

    copied_sizes = spark.createDataFrame(pa.Table.from_pylist(copies)).mapInArrow(
        copy_parts, "size BIGINT"
    )
    copied_sizes.write.format("noop").mode("append").save()


def _stream_together(
    spark: SparkSession, parts_of: Mapping[str, Sequence[Row]], scratch: str
) -> dict[str, str]:
    """Concatenate each file's parts into a new file and return the paths. If a task runs twice, one copy is used."""
    resolve_path = make_arrow_path_resolver()

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = resolve_path(scratch)
        for file in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_output_stream(
                merged_path := f"{folder}/{uuid.uuid4().hex}", compression=None
            ) as target:
                for part in file["parts"]:
                    with fs.open_input_stream(part, compression=None) as source:
                        shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
            yield pa.record_batch({"name": [file["name"]], "whole": [merged_path]})

    files = [
        {"name": name, "parts": [part.part for part in parts]}
        for name, parts in parts_of.items()
    ]
    merged = spark.createDataFrame(pa.Table.from_pylist(files)).mapInArrow(
        concat_parts, "name STRING, whole STRING"
    )
    return dict(merged.collect())


def _part_sort_key(path: str) -> tuple[int, ...]:
    """Parse the task number and the per-task file counter from a part file's path."""
    return tuple(
        map(int, re.search(r"/part-(\d+)-[0-9a-f-]{36}[.-]c(\d+)[^/]*$", path).groups())
    )
