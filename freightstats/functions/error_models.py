"""Generalized variance functions: modelled sampling error from sample size.

The survey publishes coefficients of variation (percent) not from direct
variance estimates but from fitted curves in the number of sample records
``n`` behind an estimate: ``cv = exp(a + b*L + c*L^2)`` with ``L = log(n)``.
The mean-miles curve also uses the log of the estimated mean. Logarithms use
the base 2.71828 as published, not ``e``; the base is a field of the model so
results match the published tables to the last printed digit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_LOG_BASE = 2.71828


@dataclass(frozen=True)
class TotalModel:
    """``cv = exp(intercept + slope*L + curvature*L^2)``, L = log(n)."""

    intercept: float
    slope: float
    curvature: float
    log_base: float = PUBLISHED_LOG_BASE

    def cv(self, n: Column) -> Column:
        size = F.log(self.log_base, n.cast("double"))
        return F.exp(
            F.lit(self.intercept) + F.lit(self.slope) * size + F.lit(self.curvature) * F.pow(size, 2)
        )


@dataclass(frozen=True)
class MeanModel:
    """``cv = exp(intercept + size_slope*log(n) + mean_slope*log(mean))``."""

    intercept: float
    size_slope: float
    mean_slope: float
    log_base: float = PUBLISHED_LOG_BASE

    def cv(self, n: Column, mean: Column) -> Column:
        size = F.log(self.log_base, n.cast("double"))
        level = F.log(self.log_base, mean.cast("double"))
        return F.exp(F.lit(self.intercept) + F.lit(self.size_slope) * size + F.lit(self.mean_slope) * level)


# Published curve coefficients (intercept, slope on log n, slope on log n
# squared, or on log of the mean for mean miles): value, tons, ton-miles,
# average miles per shipment.
VALUE = TotalModel(3.844, 0.039, -0.020)
TONS = TotalModel(3.761, 0.076, -0.019)
TON_MILES = TotalModel(4.092, -0.015, -0.012)
AVG_MILES = MeanModel(5.168, -0.084, -0.376)


def error_columns(n: Column, mean_miles: Column, prefix: str = "cv_") -> list[Column]:
    """The four published coefficients of variation for one estimate cell.

    ``log`` of 0 or of a negative number is NULL in Spark, so a cell with no
    records gets NULL everywhere and a non-positive mean gets a NULL mean cv.
    """
    return [
        VALUE.cv(n).alias(prefix + "value"),
        TONS.cv(n).alias(prefix + "tons"),
        TON_MILES.cv(n).alias(prefix + "ton_miles"),
        AVG_MILES.cv(n, mean_miles).alias(prefix + "avg_miles"),
    ]
