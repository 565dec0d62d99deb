"""Single-node reference SQL that defines the expected output of each exact job.

The statements use the DuckDB dialect and live in a ``sql`` directory next to the code they describe. They share
no code with the Spark jobs, so they serve as both an independent check and a concise specification.
"""

import re
import string
from functools import cache
from pathlib import Path

# Values for ``@name`` placeholders. A placeholder that names a statement expands to its full query.
_TEMPLATE_PARAMS = {
    "ascii_case": f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'",
    "gid": r"'^gid://platform/([A-Za-z0-9_]+)/([1-9][0-9]{0,17})(\?|$)'",
    "forbidden": r"'[^0-9A-Za-z,$_\x{0080}-\x{FFFF}]', '', 'g'",
}


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies, declared in ``-- uses:`` lines, in topological order."""
    direct_deps = re.findall(
        r"\w+",
        "".join(re.findall(r"^-- uses:(.*)", _load_statements()[name], re.MULTILINE)),
    )
    return list(
        dict.fromkeys(
            dep
            for upstream in direct_deps
            for dep in (*_resolve_dependencies(upstream), upstream)
        )
    )


def has_expected_sql(name: str) -> bool:
    return name in _load_statements()


def build_expected_sql(name: str) -> str:
    """Build the full reference query for job ``name``. It reads from views named after the input tables."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})"
        for dep in (*_resolve_dependencies(name), name)
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return re.sub(
        r"@(\w+)",
        lambda match: _TEMPLATE_PARAMS.get(match[1]) or build_expected_sql(match[1]),
        query,
    )
