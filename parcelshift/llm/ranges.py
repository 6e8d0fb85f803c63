"""Range partitioning with explicit bounds, so that rows can also be sent across partition boundaries."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, from_json, get, lit, when

_SAMPLES_PER_RANGE = 64


def sample_range_bounds(keys: DataFrame) -> list:
    """Return ascending bounds that split a one-column DataFrame into roughly equal ranges, one per shuffle partition.

    The bounds come from a sample of limited size. Sampling affects only load balancing, never the results.
    """
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, n_partitions * _SAMPLES_PER_RANGE / max(keys.count(), 1))
    sample = sorted(key for (key,) in keys.sample(fraction, seed=0).collect())
    return sorted(
        {
            sample[len(sample) * partition // n_partitions]
            for partition in range(1, n_partitions)
            if sample
        }
    )


def range_partition_id(
    key: Column, bounds: Sequence[str] | Sequence[int], inclusive: bool = False
) -> Column:
    """Count the ascending ``bounds`` less than ``key`` (or equal to it, if ``inclusive``) using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = from_json(
        lit(json.dumps(bounds)),
        "array<string>" if isinstance(bounds[0], str) else "array<bigint>",
    )

    def advance(index: Column, step: Column) -> Column:
        bound = get(bounds_array, index + step - 1)
        return when(bound <= key if inclusive else bound < key, index + step).otherwise(
            index
        )

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance,
    )
