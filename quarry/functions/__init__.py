"""Column-level building blocks: tokenizing, highlighting, distances, JSON typing."""
