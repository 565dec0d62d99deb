"""Pass large values that many tasks need by reference into a staged table, to avoid shuffling them."""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from feedloom.files import make_arrow_path_resolver, opens_in_arrow
from feedloom.workspace import get_staging_folder


@dataclass(frozen=True)
class StagedValues:
    """A binary ``column`` of a staged table. Queries select its :attr:`handle`, and tasks :meth:`fetch` the values.

    Staged files are immutable, so retried tasks read the same data. ``folder`` is None if only Spark can open the
    filesystem; the handle is then the value itself.
    """

    column: str
    folder: str | None

    @classmethod
    def of(cls, table: DataFrame, column: str) -> "StagedValues":
        folder = get_staging_folder(table)
        return cls(column, folder if opens_in_arrow(folder) else None)

    @property
    def handle(self) -> str:
        """The SQL expression that selects a value's handle from the staged table."""
        return (
            "struct(_metadata.file_name, _metadata.row_index)"
            if self.folder
            else self.column
        )

    def fetch(self, handles: pa.ChunkedArray) -> list[bytes]:
        """Return the values for ``handles``. If they are in storage order, each file and row group is read once."""
        if not self.folder:
            return handles.to_pylist()
        (filesystem, folder), values = make_arrow_path_resolver()(self.folder), []
        for file_name, addresses in groupby(
            handles.to_pylist(), lambda address: address["file_name"]
        ):
            with filesystem.open_input_file(f"{folder}/{file_name}") as stream:
                values += self._read(
                    pq.ParquetFile(stream),
                    [address["row_index"] for address in addresses],
                )
        return values

    def _read(self, file: pq.ParquetFile, row_indices: list[int]) -> list[bytes]:
        offsets = np.cumsum(
            [
                0,
                *(
                    file.metadata.row_group(group).num_rows
                    for group in range(file.num_row_groups)
                ),
            ]
        )
        values = []
        for group, indices_in_group in groupby(
            row_indices, lambda idx: int(offsets.searchsorted(idx, "right")) - 1
        ):
            group_values = file.read_row_group(group, [self.column], use_threads=False)[
                self.column
            ]
            values += [
                group_values[idx - int(offsets[group])].as_py()
                for idx in indices_in_group
            ]
        return values
