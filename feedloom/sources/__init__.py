"""Read exports from files or raw line tables into typed records linked to their owners."""
