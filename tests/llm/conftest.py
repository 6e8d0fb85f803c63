from __future__ import annotations

import pytest

from parcelshift.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three partitions: the iterative operators run many small jobs, and three is enough to distribute keys."""
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        },
    ):
        yield
