"""File utilities that work on any file system Spark can access."""

import re
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem, FileType
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def make_arrow_path_resolver() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a function that resolves a Hadoop path to an Arrow file system and path.

    The function is a lambda so that it is serialized by value with Spark tasks.
    """
    return lambda path: FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a://", "s3://", 1)
    )


def opens_in_arrow(directory: str) -> bool:
    """Check whether Arrow can access the directory. It supports fewer schemes than Hadoop and lacks its credentials."""
    try:
        fs, path = make_arrow_path_resolver()(directory)
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


class SharedPath:
    """A path on shared cluster storage: HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def matches(self) -> Iterator[str]:
        """Expand this path as a glob pattern and return the matches sorted by name."""
        return (
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, path: str) -> None:
        """Rename the file, failing if the target already exists."""
        target = SharedPath(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(path)

    def join_from(self, parts: Sequence[str]) -> None:
        """Create this file from ``parts`` in the same directory using native concat, which may delete them."""
        path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")
        sources = self._spark.sparkContext._gateway.new_array(path_class, len(parts))
        for index, part in enumerate(parts):
            sources[index] = path_class(part)
        self.write_text("")
        self._fs.concat(self._path, sources)

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)

    def create_folder(self) -> None:
        """Create the directory, failing if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)


class ScratchDirectory(SharedPath):
    """A temporary directory for this run, deleted on application exit unless discarded earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.create_folder()
        self._fs.deleteOnExit(self._path)

    def can_join_files(self) -> bool:
        """Check whether native concat works in this directory.

        A file system may advertise the capability and still reject the call, as encrypted HDFS does.
        """
        if not self._fs.hasPathCapability(self._path, "fs.capability.paths.concat"):
            return False
        SharedPath(self._spark, f"{self}/trial_part").write_text("\n")
        try:
            SharedPath(self._spark, f"{self}/trial").join_from([f"{self}/trial_part"])
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
