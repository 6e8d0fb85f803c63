"""Distributed suffix array and longest common prefix (LCP) construction, for finding repeats in symbol sequences.

A position is a ``doc`` number and an index ``at`` in that document's sequence. Positions are ordered by ``doc``, then
``at``. A symbol that occurs only once cannot be part of a repeat, so it terminates the preceding suffixes and does not
start a suffix of its own.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    posexplode,
    row_number,
    struct,
    substring,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.operators.joins import lookup_join
from parcelshift.operators.ranking import with_position
from parcelshift.sources.scratch import Save

_SWEEP_SCHEMA = "rank long, symbol long, copies long, doc long, at int, lcp int, length int, open boolean"


def find_earlier_repeats(
    sequences: DataFrame, save: Save, block_ranks: int = 1 << 14
) -> DataFrame:
    """For each position (``doc``, ``at``), return the ``length`` of its longest match with an earlier position.

    ``sequences`` has a unique ``doc`` and its ``symbols``, which are binary hashes. Positions without a match are
    omitted. Any position may have a second row with a shorter match. Regardless of symbol skew, no task sorts or sweeps
    more than ``block_ranks`` ranks of the suffix array, or a summary of each such block. ``copies`` is the number of
    occurrences of the position's own symbol across all sequences.
    """
    suffixes = sort_suffixes(_find_repeated_symbols(sequences, save), save, block_ranks)
    entries = save(
        suffixes.groupBy("rank", "symbol", "copies", "length", "known")
        .agg(*alias_columns(size="count(*)", first="min(struct(doc, at))"))
        .select("*", "first.*")
        .drop("first")
    )
    first_occurrences = entries.filter("size > 1").select(
        "rank", struct("doc", "at").alias("first")
    )
    duplicates = lookup_join(suffixes, first_occurrences, ["rank"], "inner").filter(
        "struct(doc, at) != first"
    )

    lcp_array = entries.join(
        compute_lcp(entries, suffixes, save), "rank", "left"
    ).fillna(0, ["lcp"])
    lcp_array = lcp_array.selectExpr(
        "rank",
        "symbol",
        "copies",
        "doc",
        "at",
        "lcp",
        f"rank DIV {block_ranks} AS block",
    )
    within_blocks = save(
        lcp_array.groupBy("block").applyInArrow(_sweep_intervals, _SWEEP_SCHEMA)
    )
    across_blocks = (
        within_blocks.filter("open")
        .groupBy("symbol")
        .applyInArrow(_sweep_intervals, _SWEEP_SCHEMA)
    )
    matches = (
        df.select("doc", "at", "length", "copies")
        for df in (duplicates, within_blocks, across_blocks)
    )
    return reduce(DataFrame.union, matches).filter("length > 0")


def sort_suffixes(suffixes: DataFrame, save: Save, block_ranks: int) -> DataFrame:
    """Compute each suffix's ``rank`` (the number of smaller suffixes) by prefix doubling. Equal suffixes share a rank.

    Ties on the first ``step`` symbols are broken by the rank ``step`` positions ahead. Only tied suffixes are
    re-ranked, and a segment without ties is excluded from later iterations. ``known`` is the step at which a rank split
    from the previous one, so their LCP is at least ``known`` and less than ``2 * known``.
    """
    base_columns = ("doc", "at", "symbol", "copies", "length")
    segment_window = Window.partitionBy("doc", col("at") + col("length"))
    active = suffixes.selectExpr(
        *base_columns, "symbol AS rank", "0 AS known", "true AS tied"
    )
    finished, step = [], 1
    while True:
        lead_rank = lead("rank", step, -1).over(segment_window.orderBy("at"))
        active = save(
            active.withColumns(
                {"ahead": lead_rank, "needed": F.max("tied").over(segment_window)}
            )
        )
        finished.append(
            active.filter("NOT needed").select(*base_columns, "rank", "known")
        )
        tied = active.filter("tied")
        if tied.isEmpty():
            return reduce(DataFrame.union, finished)
        pairs = tied.groupBy("rank", "ahead").count()
        pairs = with_position(
            pairs, ["rank"], ["ahead"], expr(f"ahead DIV {block_ranks}"), weight="count"
        )
        refined = lookup_join(tied, pairs, ["rank", "ahead"], "inner").selectExpr(
            *base_columns,
            "rank + position AS rank",
            f"if(position > 0, {step}, known) AS known",
            f"count > 1 AND length >= {2 * step} AS tied",
        )
        active = refined.union(
            active.filter("needed AND NOT tied").select(*refined.columns)
        )
        step = 2 * step


def compute_lcp(entries: DataFrame, suffixes: DataFrame, save: Save) -> DataFrame:
    """Return the ``lcp`` of each ``rank`` with the previous rank, omitting ranks where it is zero.

    As in Kasai's algorithm, adjacent suffixes that stay adjacent when both advance by one symbol have a common prefix
    that ends at the same position. Each such chain is therefore compared once, and only over the range that prefix
    doubling left unresolved.
    """
    previous = entries.selectExpr(
        "rank + size AS rank",
        "doc AS other",
        "at AS other_at",
        "length AS other_length",
    )
    pairs = (
        entries.filter("known > 0")
        .join(previous, "rank")
        .withColumn("shift", expr("other_at - at"))
    )
    alignment_keys = ["doc", "other", "shift"]
    chains = save(
        pairs.withColumn(
            "chain",
            col("at")
            - row_number().over(Window.partitionBy(*alignment_keys).orderBy("at")),
        )
        .groupBy(*alignment_keys, "chain")
        .agg(
            *alias_columns(
                earliest="max(at + known)",
                latest="min(at + least(2 * known - 1, length, other_length))",
                members="collect_list(struct(rank, at))",
            )
        )
    )
    mismatches = (
        chains.filter("earliest < latest")
        .selectExpr(
            *alignment_keys, "chain", "explode(sequence(earliest, latest - 1)) AS at"
        )
        .withColumn("other_at", expr("at + shift"))
        .join(suffixes.select("doc", "at", "symbol"), ["doc", "at"])
        .join(
            suffixes.selectExpr(
                "doc AS other", "at AS other_at", "symbol AS other_symbol"
            ),
            ["other", "other_at"],
        )
        .filter("symbol != other_symbol")
        .groupBy(*alignment_keys, "chain")
        .agg(F.min("at").alias("mismatch"))
    )
    return (
        chains.join(mismatches, [*alignment_keys, "chain"], "left")
        .selectExpr("coalesce(mismatch, latest) AS stop", "inline(members)")
        .selectExpr("rank", "stop - at AS lcp")
    )


def _find_repeated_symbols(sequences: DataFrame, save: Save) -> DataFrame:
    """Return the positions of repeated symbols, with the symbol's ID and ``copies`` and the suffix ``length``.

    The ID is the number of such positions with a smaller hash, which is the suffix's rank by its first symbol.
    """
    positions = sequences.select("doc", posexplode("symbols").alias("at", "hash"))
    counts = save(positions.groupBy("hash").count().filter("count > 1"))
    ids = with_position(
        counts, [], ["hash"], substring(F.hex("hash"), 1, 3), weight="count"
    )
    repeated = lookup_join(
        positions,
        ids.selectExpr("hash", "position AS symbol", "count AS copies"),
        ["hash"],
        "inner",
    )
    segment_id = col("at") - row_number().over(Window.partitionBy("doc").orderBy("at"))
    length = F.max("at").over(Window.partitionBy("doc", "stretch")) - col("at") + 1
    return repeated.withColumn("stretch", segment_id).select(
        "doc", "at", "symbol", "copies", length.alias("length")
    )


def _sweep_intervals(entries: pa.Table) -> pa.Table:
    """For consecutive entries, compute the depth of the deepest LCP interval that also contains an earlier position.

    An entry stays ``open`` if it is the earliest in an interval that may extend beyond these entries. Open entries get
    their ``lcp`` with the previous open entry, so that those from all blocks can be combined in a second sweep.
    """
    entries = entries.sort_by("rank")
    lcp = entries["lcp"].to_numpy()
    lcp_with_next = np.append(lcp[1:], np.iinfo(np.int32).max)
    order = np.argsort(
        np.lexsort((entries["at"].to_numpy(), entries["doc"].to_numpy()))
    )
    depths = np.maximum(
        _lcp_with_earlier_position(order, lcp),
        _lcp_with_earlier_position(order[::-1], lcp_with_next[::-1])[::-1],
    )
    is_open = depths < np.maximum(
        np.minimum.accumulate(lcp), np.minimum.accumulate(lcp_with_next[::-1])[::-1]
    )
    open_lcp = lcp.copy()
    open_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    passthrough_columns = {
        name: entries[name] for name in ("rank", "symbol", "copies", "doc", "at")
    }
    return pa.table(
        passthrough_columns | {"lcp": open_lcp, "length": depths, "open": is_open}
    )


def _lcp_with_earlier_position(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has an earlier position."""
    depths, stack = [], []
    for position, depth in zip(order.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            depth = min(depth, stack.pop()[1])
        depths.append(depth if stack else 0)
        stack.append((position, depth))
    return np.array(depths, np.int32)
