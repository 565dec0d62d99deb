"""Global ids: ``gid://platform/TYPE/NUMBER``, optionally followed by a ``?query``."""

GID_PATTERN = r"\Agid://platform/([A-Za-z0-9_]+)/([1-9][0-9]{0,17})(?:\?|\z)"


def _extract_group(gid: str, group: int) -> str:
    return f"get(regexp_extract_all({gid}, r'{GID_PATTERN}', {group}), 0)"


def gid_type(gid: str) -> str:
    """Extract TYPE, preserving its case; return null if the GID is invalid."""
    return _extract_group(gid, 1)


def gid_id(gid: str) -> str:
    """Extract NUMBER as a BIGINT; return null if the GID is invalid."""
    return f"CAST({_extract_group(gid, 2)} AS BIGINT)"


def build_gid(type_name: str, record_id: str) -> str:
    """Build a record's GID; return null if ``record_id`` is null."""
    return f"concat('gid://platform/{type_name}/', {record_id})"


def last_segment(text: str) -> str:
    """Return the part after the last ``/``, or the whole string. Used for lenient ID parsing in price exports."""
    return f"substring_index({text}, '/', -1)"
