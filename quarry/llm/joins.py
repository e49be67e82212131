"""Semi-joins of texts with a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def texts_of(docs: DataFrame, ids: DataFrame, on: list[str], broadcast_rows: int = 2_000_000) -> DataFrame:
    """The rows of ``docs`` whose key is in ``ids``, a stored table of distinct keys.

    Up to ``broadcast_rows`` keys (some tens of megabytes) go to every executor,
    so that no text is shuffled; more of them are joined by shuffling both sides.
    """
    return docs.join(F.broadcast(ids) if ids.count() <= broadcast_rows else ids, on, "left_semi")
