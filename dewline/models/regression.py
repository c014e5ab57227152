"""Robust linear regression per key, fitted without collecting a key's rows in one place."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from math import tau

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.clock import DAY
from dewline.operators.lookup import Lookup
from dewline.sources.folders import materialize


def daily_fourier_features(time_col: str) -> list[Column]:
    """Return cosine and sine features that let a linear model fit a daily cycle of any phase."""
    angle = F.pmod(F.unix_micros(time_col), DAY) * (tau / DAY)
    return [F.cos(angle), F.sin(angle)]


@dataclass(frozen=True)
class LinearModel:
    """Linear regression of `target` on `features`, with an intercept.

    Spark aggregates the normal equations, so only a few values per key and task are shuffled. The
    model is then refitted with Cauchy weights to suppress outliers: a residual of `outlier_scale`
    halves a row's weight. `ridge` shrinks the slopes of keys with few rows towards zero.
    """

    features: Sequence[Column]
    target: Column
    outlier_scale: float
    ridge: float = 1.0

    def fit(
        self,
        df: DataFrame,
        key: str,
        weight: Column | None = None,
        extra: Sequence[Column] = (),
    ) -> DataFrame:
        """Fit one model per key and materialize `key`, `coefficients` and any `extra` aggregates."""
        weight = F.lit(1.0) if weight is None else weight
        initial_fit = Lookup(self._solved(df, key, weight), [key])
        scaled_residual = (self.target - self.estimate()) / self.outlier_scale
        return self._solved(
            initial_fit.join(df),
            key,
            weight / (1 + scaled_residual * scaled_residual),
            *extra,
        )

    def estimate(self) -> Column:
        """Return the prediction for rows already joined to their key's `coefficients`."""
        terms = [
            F.col("coefficients")[index] * term
            for index, term in enumerate(self._terms())
        ]
        return sum(terms[1:], terms[0])

    def _terms(self) -> list[Column]:
        return [F.lit(1.0), *self.features]

    def _solved(
        self, df: DataFrame, key: str, weight: Column, *extra: Column
    ) -> DataFrame:
        term_cols = {
            f"term_{index}": term
            for index, term in enumerate([*self._terms(), self.target])
        }
        moments = [
            F.sum(F.col("fit_weight") * F.col(left) * F.col(right))
            for left, right in combinations_with_replacement(term_cols, 2)
        ]
        penalty = np.diag([0.0] + [self.ridge] * len(self.features))

        @F.pandas_udf("array<double>")
        def solve(moment_sums: pd.Series) -> pd.Series:
            size = len(penalty) + 1
            gram = np.zeros((len(moment_sums), size, size))
            row_idx, col_idx = np.triu_indices(size)
            gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.stack(
                moment_sums
            )
            solutions = np.linalg.solve(gram[:, :-1, :-1] + penalty, gram[:, :-1, -1:])
            return pd.Series(list(solutions[:, :, 0]))

        by_key = df.withColumns({**term_cols, "fit_weight": weight}).groupBy(key)
        return materialize(
            by_key.agg(solve(F.array(*moments)).alias("coefficients"), *extra)
        )
