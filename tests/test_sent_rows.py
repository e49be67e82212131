"""How many rows jobs over whole collections send between tasks."""

from __future__ import annotations

import pytest
from quarry.operators.index import TextIndex, build_postings, postings_within_rows
from quarry.operators.analysis import field_tokens


def sent_rows(df) -> int:
    """Runs a frame; the number of rows that its plan writes for other tasks."""
    df.collect()
    plans, total = [df._jdf.queryExecution().executedPlan()], 0
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            plans.append(plan.plan())
            continue
        if name == "ShuffleExchangeExec":
            total += plan.metrics().apply("shuffleRecordsWritten").value()
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return total


@pytest.fixture(scope="module")
def alike(spark):
    """Made-up documents of forty words each, any two of which share words."""
    rows = [("assets", f"d{i:03d}", f"unit {i % 7}", " ".join(f"w{(i * j) % 61}" for j in range(1, 41))) for i in range(300)]
    return spark.createDataFrame(rows, "core string, id string, title string, subject string")


def test_postings_of_whole_collections_stay_in_their_task(alike):
    tokens = field_tokens(alike)
    got = postings_within_rows(tokens)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, build_postings(alike).collect()))
    assert sent_rows(got) == 0


def test_vocabulary_is_counted_before_terms_are_sent(alike):
    index = TextIndex.from_documents(alike)
    assert sorted(map(tuple, index.every_term().collect())) == sorted(map(tuple, index.vocabulary.collect()))
    assert sent_rows(index.every_term()) < index.postings.count() / 10
