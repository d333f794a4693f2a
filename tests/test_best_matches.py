"""Best matches between factor vectors against a plain product of all of them."""

from __future__ import annotations

import numpy as np
import pytest

from critica.operators import best_matches


@pytest.mark.parametrize("each", [300, 5000])
def test_best_matches_equal_a_plain_product(spark, monkeypatch, each):
    # Made-up factors in eighths, so that sums are exact and scores tie.
    monkeypatch.setattr(best_matches, "COLUMNS_EACH", each)
    random = np.random.default_rng(3)
    left, right = random.integers(-8, 9, (300, 4)) / 8, random.integers(-8, 9, (1300, 4)) / 8
    skip = {i: random.choice(1400, i, replace=False).tolist() for i in range(0, 300, 2)}  # some are no column
    skip[8] = list(range(1295))  # leaves fewer than asked for
    rows = spark.createDataFrame([(i, v.tolist(), skip.get(i)) for i, v in enumerate(left)], "row int, factors array<float>, skip array<int>")
    columns = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(right)], "column int, factors array<float>")
    got = best_matches.best_matches(rows, columns, 7).toPandas().sort_values(["row", "score", "column"], ascending=[True, False, True])
    scores = left @ right.T
    for i, own in got.groupby("row"):
        order = [c for c in np.argsort(-scores[i], kind="stable").tolist() if c not in set(skip.get(i, []))][:7]
        assert own.column.tolist()[:7] == order
        assert own.score.tolist()[:7] == scores[i, order].tolist()
    assert got.row.nunique() == 300
