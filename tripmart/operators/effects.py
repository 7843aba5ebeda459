"""An additive model of group effects: a categorical regression fitted by aggregation.

A target is predicted as an intercept plus one effect per stage, such as a route or hour
effect. Each stage takes one scan and is fitted to the residuals of the previous stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import broadcast_if_small, cut_lineage, join_null_safe


@dataclass(frozen=True)
class Stage:
    """A model stage that fits an effect on each of `targets` for every value of `keys`.

    Effects are shrunk toward 0 as if each group had `prior` extra rows with zero residual,
    which avoids overfitting rare groups.
    """

    keys: Sequence[str]
    targets: Sequence[str]
    prior: float = 1.0


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model with an intercept per target and an effects table per stage."""

    bases: dict[str, float]
    stages: tuple[tuple[Stage, DataFrame], ...] = ()

    @classmethod
    def fit(cls, df: DataFrame, stages: Sequence[Stage]) -> EffectsModel:
        """Fit the stages in order, ignoring null targets."""
        model = cls({target: 0.0 for stage in stages for target in stage.targets})
        for stage in stages:
            model = model._extended(df, stage)
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `expected_<target>` for each target. Unseen groups get an effect of zero."""
        df = df.withColumns(
            {f"expected_{t}": F.lit(base) for t, base in self.bases.items()}
        )
        for stage, effects_df in self.stages:
            df = join_null_safe(df, effects_df, stage.keys, "left")
            for t in stage.targets:
                prediction = F.expr(f"expected_{t} + coalesce(on_{t}, 0)")
                df = df.withColumn(f"expected_{t}", prediction).drop(f"on_{t}")
        return df

    def _extended(self, df: DataFrame, stage: Stage) -> EffectsModel:
        targets = stage.targets
        grouped = self.predict(df).groupBy(*stage.keys)
        residuals_df = cut_lineage(
            grouped.agg(
                *(F.expr(f"sum({t} - expected_{t}) AS miss_{t}") for t in targets),
                *(F.expr(f"count({t}) AS rows_{t}") for t in targets),
            )
        )
        # The global mean residual goes into the intercept rather than the group effects.
        mean_residuals_df = residuals_df.selectExpr(
            *(
                f"coalesce(try_divide(sum(miss_{t}), sum(rows_{t})), 0D)"
                for t in targets
            )
        )
        offsets = dict(zip(targets, mean_residuals_df.first()))
        effect_exprs = (
            f"(miss_{t} - rows_{t} * {offset!r}D) / (rows_{t} + {stage.prior!r}D) AS on_{t}"
            for t, offset in offsets.items()
        )
        effects_df = residuals_df.selectExpr(*stage.keys, *effect_exprs)
        bases = {
            target: base + offsets.get(target, 0) for target, base in self.bases.items()
        }
        return EffectsModel(
            bases, (*self.stages, (stage, broadcast_if_small(effects_df)))
        )
