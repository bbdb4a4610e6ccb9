"""Quality checks for missing, malformed, stale or inconsistent feed and landing zone data."""
