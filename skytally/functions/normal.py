"""Standard normal distribution functions, which Spark SQL does not provide."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients p and b1 to b5 of Abramowitz and Stegun (1964), formula 26.2.17. Error < 7.5e-8.
_P = 0.2316419
_B = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

# Beyond this many standard deviations, the density underflows to 0 in double precision.
MAX_Z_SCORE = 40.0


def density(z: Column) -> Column:
    """Return the probability density (PDF) at z."""
    return F.exp(-(z**2) / 2) / math.sqrt(2 * math.pi)


def upper_tail(z: Column) -> Column:
    """Return the survival function, P(Z > z)."""
    tail_probability = density(z) * _mills_ratio(F.abs(z))
    return F.when(z >= 0, tail_probability).otherwise(1 - tail_probability)


def upper_tail_mean(z: Column) -> Column:
    """Return the conditional mean E[Z | Z > z], the inverse Mills ratio."""
    return F.when(z >= 0, 1 / _mills_ratio(z)).otherwise(density(z) / upper_tail(z))


def _mills_ratio(z: Column) -> Column:
    t = 1 / (1 + _P * z)
    return reduce(lambda acc, b: (acc + b) * t, reversed(_B), F.lit(0.0))
