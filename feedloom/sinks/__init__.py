"""Output sinks: atomic releases, stored tables and delimited feeds."""
