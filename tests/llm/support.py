"""Small test corpora and reference implementations of shared operator logic. All text is synthetic."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

import duckdb

from feedloom.crosscheck import build_expected_sql
from tests.support import make_df

# Names that the operators use internally for columns and lambda variables.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "count",
    "digest",
    "version",
    "kept",
    "words",
    "body",
    "score",
    "edges",
    "removed_words",
    "key_hash",
    "rate",
    "copies",
    "content",
    "level",
    "kind",
    "n_tokens",
    "`odd.name`",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "an",
    "be",
    "co",
    "dé",
    "er",
    "fi",
    "go",
    "hu",
    "is",
    "jo",
    "ka",
    "lu",
    "mi",
    "no",
    "op",
    "ra",
    "st",
    "ti",
)


def words_in(text: str | None, *, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def prose(seed: int, length: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'untouched' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows: Iterable[tuple]):
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    return with_conflicting_columns(
        make_df(spark, list(rows), "doc_id BIGINT, text STRING")
    )


def lowest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def run_reference_sql(name: str, data_dir: str) -> tuple[list[str], Counter]:
    with duckdb.connect(config={"max_temp_directory_size": "2GB"}) as connection:
        for table in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(build_expected_sql(name))
        return list(result.columns), Counter(result.fetchall())
