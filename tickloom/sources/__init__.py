"""Data sources and sinks: topics, text feeds, the landing zone and tables."""
