"""Run Spark SQL scripts composed of named stages."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_STAGE_HEADER = re.compile(r"^-- stage: (\w+)[ \t]*$", re.MULTILINE)
_BRACES = re.compile(r"\{(\w+)\}|[{}]")


def run_stages(
    spark: SparkSession,
    script: str,
    tables: Mapping[str, DataFrame],
    params: Mapping[str, object],
) -> DataFrame:
    """Build a DataFrame for each stage of a script in order and return the last one.

    A stage is a ``-- stage: <name>`` header followed by one query. It references ``tables`` and earlier stages as
    ``{name}`` and ``params`` as ``:name``, which Spark binds as typed values. Other braces are treated as
    literals. Stages are lazy, so the script is optimized as one plan, and no temp views remain in the session.
    """
    _, *parts = _STAGE_HEADER.split(script)
    if not parts:
        raise ValueError("the script has no line of the form '-- stage: <name>'")
    relations = dict(tables)
    stage_names, queries = parts[::2], parts[1::2]
    for name, query in zip(stage_names, queries):
        if name in relations:
            raise ValueError(f"stage name {name} is already taken")
        if relations:
            query = _BRACES.sub(
                lambda match: (
                    match[0] if match[1] in relations else _escape_braces(match[0])
                ),
                query,
            )
        relations[name] = spark.sql(query, args=dict(params), **relations)
    return relations[stage_names[-1]]


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
