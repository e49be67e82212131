"""A five-document catalog with hand-checked answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import COLLECTION_SCHEMA


def _ts(y, m, d):
    return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)


ROWS = [
    ("a", "shop", "Superman returns", "a hero returns to the city", "film", 10.0, 0.5, 300, True, _ts(2018, 1, 1),
     ["hero", "dvd"], _ts(2025, 1, 1)),
    ("b", "shop", "City guide", "superman and batman tour the city", "book", 25.0, 1.5, 100, False, _ts(2018, 6, 1),
     ["hero"], _ts(2025, 1, 1)),
    ("c", "shop", "Supreman", "misprinted poster", "print", None, 0.25, 50, True, None, [], _ts(2025, 1, 1)),
    ("d", "shop", "Batman", "the dark city", "film", 10.0, 0.5, 9007199254740993, True, _ts(2019, 1, 1),
     ["dvd", "dvd"], _ts(2025, 1, 1)),
    ("e", "shop", "Supermen", None, "book", 5.0, None, 0, None, _ts(2017, 1, 1), None, _ts(2025, 1, 1)),
]


def catalog(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ROWS, COLLECTION_SCHEMA)
