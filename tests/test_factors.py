"""Vectors learned from ratings against plain equations."""

from __future__ import annotations

import numpy as np
import pytest

from ratingkit.operators import factors
from ratingkit.operators.effects import FOUR_EFFECTS, fit_effects


def test_vectors_solve_each_users_equations(spark, monkeypatch):
    monkeypatch.setattr(factors, "CHUNK", 20)
    rng = np.random.default_rng(1)
    rated = [(u, i * 1000, float(x)) for u in range(40) for i, x in zip(rng.choice(15, 6, replace=False).tolist(), rng.normal(size=6), strict=True)]
    rows = spark.createDataFrame([*rated, (None, 0, 1.0)], "user_id long, item_id long, left double")
    found = {(r.side, r.key): np.array(r.vector) for r in factors.alternating_least_squares(rows, 3, 0.2, 4).collect()}
    assert len(found) == 40 + len({i for _, i, _ in rated})
    errors = []
    for user in range(40):
        items = np.array([found["item_id", i] for u, i, _ in rated if u == user])
        left = np.array([x for u, _, x in rated if u == user])
        want = np.linalg.solve(items.T @ items + 0.2 * 6 * np.eye(3), items.T @ left)
        assert found["user_id", user] == pytest.approx(want, abs=1e-4)
        errors += (left - items @ want).tolist()
    assert np.square(errors).sum() < 0.8 * sum(x * x for _, _, x in rated)
