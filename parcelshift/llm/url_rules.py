"""Allow and block rules for URLs, applied by a sort-merge range join using only built-in Spark functions.

With its labels reversed, ``example.net`` becomes ``net.example.``, and the keys of all its subdomains form one
interval of the sort order. The same holds for paths that share a prefix. These intervals nest but never partially
overlap, so a sweep over sorted URLs and interval endpoints only needs a stack of the active rules. The rules table can
be any size; neither side is broadcast or grouped by host.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    last,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    unhex,
    when,
)

from parcelshift.llm.corpus import null_to_empty, unpack_row
from parcelshift.llm.ranges import range_partition_id, sample_range_bounds
from parcelshift.sources.scratch import materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    df: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row, replacing any columns of those names.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence, then the one with the longer host, then block over allow. If
    no rule matches, ``rule`` is null and the verdict is ``default``. A null rule path is treated as empty and matches
    every path; rules without a host or with an unknown verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved. All columns
    of ``df`` are shuffled, so drop large ones first.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    rules = materialize(_normalize_rules(rules))
    host, path = (
        regexp_extract(null_to_empty(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    urls = materialize(
        df.select(
            struct("*").alias("row"),
            monotonically_increasing_id().alias("number"),
            _lower_ascii(host).alias("host"),
            path.alias("path"),
        )
    )

    host_matches = with_matching_prefixes(
        urls.select(_host_key(col("host")).alias("key"), "number", "path"),
        rules.select(
            col("host_key").alias("key"), col("host_key").alias("entry")
        ).distinct(),
    )
    path_key = concat("host_key", lit("?"), "path").alias("key")
    path_matches = with_matching_prefixes(
        host_matches.withColumn("host_key", explode("stack")).select(
            path_key, "number"
        ),
        rules.select(path_key, "entry"),
    )
    best_matches = path_matches.groupBy("number").agg(
        F.max(array_max("stack")).alias("winner")
    )

    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
    }
    return unpack_row(urls.join(best_matches, "number", "left"), output_columns)


def with_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each point's ``key`` with ``stack``, the entries of all matching prefixes, shortest first.

    ``points`` has ``key`` and a ``number`` that salts equal keys across tasks. ``prefixes`` has distinct ``key``
    values and an ``entry`` for each. Keys must not contain ``#``. Rows are range-partitioned by key and each partition
    is swept independently, so an interval is reopened in every partition that it overlaps.
    """
    passthrough_columns = [name for name in points.columns if name != "key"]
    points = points.withColumn(
        "key", concat("key", lit("#"), col("number").cast("string"))
    )
    range_bounds = sample_range_bounds(
        points.select("key").union(prefixes.select("key"))
    )
    # Byte 0xFF never occurs in UTF-8, so the end key sorts just after everything that starts with the prefix.
    start = col("key")
    end = concat("key", unhex(lit("FF")).cast("string"))
    first_range = range_partition_id(start, range_bounds)
    last_range = range_partition_id(end, range_bounds)
    pushes = prefixes.withColumn(
        "range", explode(sequence(first_range, last_range))
    ).withColumn("step", lit(1))
    pops = prefixes.select(
        end.alias("key"), last_range.alias("range"), lit(-1).alias("step")
    )
    endpoints = pushes.unionByName(pops, allowMissingColumns=True)

    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    depth = F.sum("step").over(running_window)
    max_depth = (
        endpoints.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    stack_entries = [
        last(when(col("depth") == level, col("entry")), ignorenulls=True).over(
            running_window
        )
        for level in range(1, max_depth + 1)
    ]
    return (
        points.withColumns({"range": first_range, "step": lit(0)})
        .unionByName(endpoints, allowMissingColumns=True)
        .repartitionById(len(range_bounds) + 1, "range")
        .withColumn("depth", depth.cast("int"))
        .withColumn("stack", F.slice(array(*stack_entries), 1, col("depth")))
        .filter("step = 0")
        .select(*passthrough_columns, "stack")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, deduplicate by host and path, and add an ``entry`` that sorts by precedence."""
    valid_rules = (
        rules.select(
            _lower_ascii(col("host")).alias("host"),
            null_to_empty("path").alias("path"),
            "verdict",
        )
        .filter(
            col("host").rlike(r"\A[^/?#]+\z")
            & ~col("path").rlike("[?#]")
            & col("verdict").isin(*VERDICTS)
        )
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", concat("host", "path"))
    )
    entry = struct(
        length("rule").alias("length"),
        length("host").alias("host_length"),
        "rule",
        "verdict",
    )
    return valid_rules.select(
        _host_key(col("host")).alias("host_key"), "path", entry.alias("entry")
    )


def _host_key(host: Column) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
