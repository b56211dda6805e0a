"""The additive-effects model as a ``pyspark.ml`` estimator.

``AdditiveEffects(lam=3.0, maxSE=0.1).fit(train)`` returns a model whose
``transform`` adds a ``prediction`` column, so the model drops into an
``ml.Pipeline`` next to other stages. The work is done by ``fit_effects`` and
``predictions``; the estimator only carries the parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from ratingkit.operators.effects import (
    FOUR_EFFECTS,
    Effect,
    EffectsFit,
    ScoreConfig,
    fit_effects,
    predictions,
    rmse,
)


class _AdditiveEffectsParams(Params):
    lam = Param(Params._dummy(), "lam", "shrinkage penalty shared by all effects", TypeConverters.toFloat)
    maxSE = Param(
        Params._dummy(),
        "maxSE",
        "gate: a gated effect counts only where its raw-rating standard error is at most this; "
        "negative means no gate",
        TypeConverters.toFloat,
    )
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(lam=0.0, maxSE=-1.0, predictionCol="prediction")


class AdditiveEffects(Estimator, _AdditiveEffectsParams):
    """Fit ``rating ~ mu + effects`` in the given order with one shared penalty."""

    def __init__(
        self,
        effects: Sequence[Effect] = FOUR_EFFECTS,
        lam: float = 0.0,
        maxSE: float = -1.0,
        predictionCol: str = "prediction",
    ) -> None:
        super().__init__()
        self.effects = tuple(effects)
        self._set(lam=lam, maxSE=maxSE, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> AdditiveEffectsModel:
        fit = fit_effects(dataset, self.effects, [self.getOrDefault("lam")], name="estimator")
        model = AdditiveEffectsModel(fit)
        model._set(maxSE=self.getOrDefault("maxSE"), predictionCol=self.getOrDefault("predictionCol"))
        model._set(lam=self.getOrDefault("lam"))
        return model


class AdditiveEffectsModel(Model, _AdditiveEffectsParams):
    """A fitted model: the training mean and its written effect tables."""

    def __init__(self, fit: EffectsFit) -> None:
        super().__init__()
        self.fit_result = fit

    @property
    def mu(self) -> float:
        return self.fit_result.mu

    def effect_table(self, column: str) -> DataFrame:
        """The fitted effects of one key: key, ``n``, ``b`` (and ``se`` when gated)."""
        return self.fit_result.table(column, 0)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        max_se = self.getOrDefault("maxSE")
        cfg = ScoreConfig(0, None if max_se < 0 else max_se)
        scored = predictions(self.fit_result, dataset, [cfg])
        return scored.withColumnRenamed("_pred0", self.getOrDefault("predictionCol")).drop("_unscored")

    def evaluate(self, dataset: DataFrame, label: str = "rating") -> DataFrame:
        """RMSE of the predictions, null when any row cannot be scored."""
        return rmse(self.transform(dataset), label=label, prediction=self.getOrDefault("predictionCol"))
