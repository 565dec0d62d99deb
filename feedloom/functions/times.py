"""Timestamp functions. Calendar operations use UTC regardless of the session time zone."""


def parse_export_timestamp(text: str) -> str:
    """Parse a timestamp such as ``2024-01-31T09:30:00Z``; return null if it is missing."""
    return f"try_cast({text} AS TIMESTAMP)"


def format_utc(timestamp: str, pattern: str) -> str:
    """Format a timestamp in UTC using a datetime pattern."""
    utc_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    return f"""to_csv(struct({utc_ntz}), map('timestampNTZFormat', "{pattern}"))"""


def truncate_to_utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"
