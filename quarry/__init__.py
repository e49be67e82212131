"""quarry: full-text search and search analytics as Spark DataFrame jobs.

Documents live in ordinary tables.  Tokens, postings, vocabulary and field
statistics are derived DataFrames; every query operator is a function from
DataFrames to DataFrames, so Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
