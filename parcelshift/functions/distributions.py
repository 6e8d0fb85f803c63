"""Statistical moments and probability distributions as column expressions."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, when

from parcelshift.functions.columns import Expression, as_column

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.959964


def population_variance(column: str) -> str:
    """Build SQL for the population variance: exactly 0 for a constant, so division can yield null instead of noise."""
    return f"if(min({column}) < max({column}), var_pop({column}), 0)"


def normal_cdf(z: Expression) -> Column:
    """Compute the standard normal CDF at ``z``, accurate far into the tails.

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    """
    z = as_column(z)
    erfc = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), -z / math.sqrt(2)
    )
    return when(z.isNotNull(), erfc.cast("double") / 2)


def poisson_draw(uniform_hash: Expression) -> Column:
    """Sample from Poisson(1) by applying the inverse CDF to a uniformly distributed 64-bit hash."""
    hash_value = as_column(uniform_hash)
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(14))
    thresholds = [int((probability - 0.5) * 2**64) for probability in cdf]
    draw = when(hash_value < thresholds[0], 0)
    for count, threshold in enumerate(thresholds[1:], start=1):
        draw = draw.when(hash_value < threshold, count)
    return draw.otherwise(len(thresholds))
