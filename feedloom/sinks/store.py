"""An output folder to which each run or load is committed atomically.

    <folder>/data/<run>/<output>/...   immutable data files
    <folder>/releases/00000001.json    one commit marker per completed run, listing its outputs

Readers find data only through the markers, so an interrupted run is never visible. A newer release supersedes
an older one without overwriting or deleting it, which also keeps in-progress downloads intact.
Only one job may write to a store at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from feedloom.files import SharedPath
from feedloom.tuning import get_table_partitioning
from feedloom.workspace import make_unique_path


@dataclass
class Release:
    """The outputs of one run.

    An output listed in ``restated`` supersedes its versions from earlier releases, except for the oldest
    ``spared[output]`` versions, which remain active.
    """

    store: "Store"
    number: int
    label: str
    run: str
    outputs: list[str] = field(default_factory=list)
    restated: list[str] = field(default_factory=list)
    spared: dict[str, int] = field(default_factory=dict)
    spread: dict[str, int] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.store.folder}/data/{self.run}"

    def path(self, output: str) -> str:
        return f"{self.folder}/{output}"

    def add(self, output: str, *, restates: bool = False) -> str:
        """Register ``output`` in this release and return the path to write it to."""
        self.outputs.append(output)
        if restates:
            self.restated.append(output)
        return self.path(output)

    def write(
        self, output: str, rows: DataFrame, *, restates: bool = False
    ) -> DataFrame:
        """Write ``rows`` as a Parquet output and return a DataFrame that reads the written files."""
        path = self.add(output, restates=restates)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Store:
    """Manages the releases in ``folder``, which defaults to a new folder in the cluster's shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(
            SharedPath(spark, folder or make_unique_path(spark, "output"))
        )
        self._releases: list[Release] = []
        self._reading = Lock()
        self._new_spread = get_table_partitioning(spark)

    def releases(self) -> list[Release]:
        """Return all committed releases, oldest first."""
        with self._reading:
            while (
                marker := SharedPath(self.spark, self._marker(len(self._releases) + 1))
            ).exists():
                self._releases.append(
                    Release(
                        self, len(self._releases) + 1, **json.loads(marker.read_text())
                    )
                )
            return list(self._releases)

    @property
    def spread(self) -> dict[str, int]:
        """The number of ``buckets`` and ``shop_groups`` for partitioned tables, fixed by the first release."""
        releases = self.releases()
        if releases and not releases[0].spread:
            raise ValueError(
                f"{self.folder} was begun before tables were partitioned. Load them into a new folder."
            )
        return releases[0].spread if releases else self._new_spread

    def has_release(self, label: str) -> bool:
        return any(release.label == label for release in self.releases())

    def paths(self, output: str) -> list[str]:
        """Return the paths of ``output`` that no later release has superseded, oldest first."""
        paths: list[str] = []
        for release in self.releases():
            if output in release.restated:
                del paths[release.spared.get(output, 0) :]
            if output in release.outputs:
                paths.append(release.path(output))
        return paths

    def latest(self, output: str) -> DataFrame:
        """Read a Parquet output, such as a report, from the latest release that contains it."""
        paths = self.paths(output)
        if not paths:
            raise LookupError(f"No release in {self.folder} has the output {output}.")
        return self.spark.read.parquet(paths[-1])

    @contextmanager
    def publish(self, label: str) -> Iterator[Release]:
        """Yield a new release and commit its outputs atomically if the block exits without an error."""
        release = Release(self, len(self.releases()) + 1, label, run=uuid.uuid4().hex)
        yield release
        marker = SharedPath(self.spark, release.path("_release.json"))
        manifest = {
            name: getattr(release, name)
            for name in ("label", "run", "outputs", "restated", "spared")
        }
        marker.write_text(
            json.dumps(
                manifest | ({"spread": self._new_spread} if release.number == 1 else {})
            )
        )
        marker.rename_to(self._marker(release.number))

    def _marker(self, number: int) -> str:
        return f"{self.folder}/releases/{number:08d}.json"
