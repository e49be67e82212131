"""Names found in made-up documents."""

from __future__ import annotations

from quarry.operators.mentions import mentions_of
from quarry.session import work_dir


def test_longer_names_hide_those_within_them(spark):
    rows = [("a1", "assets", "Pump", None), ("a2", "assets", "main pump", None), ("a3", "assets", "Pump house", None), ("a4", "assets", "MAIN-PUMP!", None),
            ("a5", "assets", "of the", None), ("a6", "assets", "...", None), ("a7", "assets", None, "pump"),
            ("m1", "manuals", "The main pump", "pump, main pump house; of the pump"), ("m2", "alerts", "main", "pump"), ("m3", "alerts", None, "")]
    docs = spark.createDataFrame(rows, "id string, core string, title string, subject string")
    stops = spark.createDataFrame([("en", " The"), ("de", "of"), ("en", None)], "lang string, term string")
    root = work_dir(spark, "names")
    got = {(r.id, r.name): (r.core, r.mentions, r.assets) for r in mentions_of(docs, "assets", stops, root).collect()}
    assert got == {("m1", "main pump"): ("manuals", 2, 2), ("m1", "pump"): ("manuals", 2, 1), ("m1", "pump house"): ("manuals", 1, 1), ("m2", "pump"): ("alerts", 1, 1)}
    assert {(r.name, r.id) for r in spark.read.parquet(root).collect()} == {("pump", "a1"), ("main pump", "a2"), ("main pump", "a4"), ("pump house", "a3")}
