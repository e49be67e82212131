"""Readers for collection tables, JSON feeds and streams."""
