import hashlib
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from feedloom.llm.addresses import StagedValues
from feedloom.workspace import stage


def test_fetch_supports_random_access_and_large_values_flush_row_groups(spark):
    value_expr = (
        "CAST(repeat(md5(string(id)), IF(id % 3 = 0, 20000, id)) AS BINARY) AS value"
    )
    table = stage(
        spark.range(0, 60, 1, 2).selectExpr("id", value_expr), "values", large_rows=True
    )
    values = StagedValues.of(table, "value")
    handles = (
        table.selectExpr("id", f"{values.handle} AS handle", "hash(id) AS draw")
        .orderBy("draw")
        .toArrow()
    )

    assert handles.nbytes < 10_000
    assert values.fetch(handles["handle"]) == [
        hashlib.md5(str(n).encode()).hexdigest().encode() * (n if n % 3 else 20000)
        for n in handles["id"].to_pylist()
    ]
    files = Path(urlparse(values.folder).path).glob("part-*")
    assert [pq.read_metadata(file).num_row_groups for file in files] == [11, 11]
