"""Joint fits, error bars and carried trends against plain NumPy versions, on ratings made up for the tests."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from ratingkit.operators.effects import FOUR_EFFECTS, fit_effects
from ratingkit.plans import models
from ratingkit.workspace import materialize

KEYS = ("item_id", "user_id", "day", "genres")
SCHEMA = "item_id long, user_id long, day date, genres string, rating double"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(6)
    day = datetime.date(1969, 12, 28)
    genres = {i: draw.choice(["Drama", "", None, "A|B"]) for i in range(12)}
    pairs = [(draw.randrange(12), draw.randrange(25)) for _ in range(300)]
    return [(i, u, day + datetime.timedelta(draw.randrange(9)), genres[i], draw.randint(1, 10) / 2) for i, u in pairs]


def test_error_bars_equal_a_bootstrap(spark):
    rng = np.random.default_rng(2)
    truth = rng.normal(size=2000)
    guesses = truth[:, None] + rng.standard_t(8, size=(2000, 3)) * [1.0, 0.8, 0.1] + rng.normal(size=(2000, 1)) * 0.5
    table = spark.createDataFrame([(*map(float, g), float(t), None) for g, t in zip(guesses, truth, strict=True)], "a double, b double, c double, rating double, d double")
    out = models.error_bars(table.repartition(5), ["a", "b", "c", "d"])
    squares = (guesses - truth[:, None]) ** 2
    drawn = np.array([np.sqrt(squares[rng.integers(0, 2000, 2000)].mean(axis=0)) for _ in range(4000)])
    assert [r[0] for r in out[:3]] == pytest.approx(np.sqrt(squares.mean(axis=0)))
    assert [r[1] for r in out[:3]] == pytest.approx(drawn.std(axis=0), rel=0.05)
    assert [r[3] for r in out[1:3]] == pytest.approx((drawn[:, :-1] - drawn[:, 1:]).std(axis=0), rel=0.05)
    assert out[0][2:] == (None, None) and out[3] == (None,) * 4
