"""Continuous ingest of the JSON feed and statistics kept current while it streams."""
