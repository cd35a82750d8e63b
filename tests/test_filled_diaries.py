"""Gaps in diaries, filled from the nearest complete diary, against a comparison with every donor."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spark_tally.operators.neighbours import _closest, nearest_complete
from spark_tally.operators.revisions import latest_revision
from spark_tally.plans.survey_estimates import filled_diaries
from spark_tally.plans.time_use import survey


def by_trying_all(rows):
    donors = sorted((i, c) for i, c in rows if -1 not in c)
    ids, cells = [i for i, _ in donors], np.array([c for _, c in donors])
    found = {}
    for i, own in rows:
        if -1 in own and donors:
            own = np.array(own)
            far = np.abs(cells - own)[:, own >= 0].sum(axis=1)
            found[i] = (int(far.min()), ids[int(far.argmin())])
    return found


@pytest.mark.parametrize("donors", [0, 1, 600])
def test_nearest_complete_rows_match_brute_force(spark, donors):
    rng = np.random.default_rng(3)
    cells = rng.integers(0, 12, (donors + 80, 4))
    cells[donors:][rng.random((80, 4)) < 0.5] = -1
    cells[donors:, 0] = -1
    cells[-1] = -1
    rows = [(int(i), c.tolist()) for i, c in zip(rng.permutation(len(cells)), cells)]
    got = nearest_complete(spark.createDataFrame(rows, "id long, cells array<int>"), leaf_rows=20).collect()
    assert {r.id: (r.distance, r.donor_id) for r in got} == by_trying_all(rows)


def test_a_leaf_answers_only_with_rows_within_reach():
    rng = np.random.default_rng(5)
    donors = rng.integers(0, 50, (300, 12))
    asked = np.where(rng.random((40, 12)) < 0.3, -1, rng.integers(0, 50, (40, 12)))
    expected = []
    for own in asked:
        far = np.abs(donors - own)[:, own >= 0].sum(axis=1)
        expected.append((int(far.min()), int(far.argmin())))
    limits = [far + n % 3 - 1 for n, (far, _) in enumerate(expected)]  # one too little, just enough, one too much
    rows = pd.DataFrame({
        "leaf": 0, "part": 0, "id": pd.array([*range(300), *[None] * 40], "Int64"),
        "cells": [*donors, *asked], "within": pd.array([*[None] * 300, *limits], "Int64"),
    })
    got = pd.concat(_closest(iter([rows.iloc[:200], rows.iloc[200:]])))
    assert list(zip(got["distance"], got["donor_id"])) == [e for n, e in enumerate(expected) if n % 3]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_of_the_survey_are_filled(spark, data_root, scratch, folder):
    latest = latest_revision(survey(spark, f"{data_root}/{folder}"))
    names = [c for c in latest.columns if c[0] == "t" and c[1:].isdigit()]
    cells = F.array(*[F.when(F.col(c) >= 0, F.col(c)).otherwise(-1) for c in names])
    rows = [tuple(r) for r in latest.select("tucaseid", cells).collect()]
    own, expected = dict(rows), by_trying_all(rows)
    got = filled_diaries(latest, f"{scratch}/filled").collect()
    assert {(r.tucaseid, r.column_name): (r.minutes, r.distance, r.donor_id) for r in got} == {
        (i, c): (own[donor][at], far, donor)
        for i, (far, donor) in expected.items() for at, c in enumerate(names) if own[i][at] == -1
    }
    filled = spark.read.parquet(f"{scratch}/filled")
    assert filled.columns == latest.columns and filled.count() == len(rows)
    assert filled.where(" or ".join(f"{c} is null or {c} < 0" for c in names)).isEmpty()
