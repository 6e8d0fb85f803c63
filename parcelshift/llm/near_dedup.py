"""Detect near-duplicate documents with a multi-index Hamming join of b-bit MinHash signatures.

The join follows Norouzi, Punjani and Fleet 2012, "Fast search in Hamming space with multi-index hashing". Documents
with identical shingle sets form one node. Candidate pairs are never materialized: nodes that share a bucket are
assigned to tiles of bounded size, where a task compares them and emits at most one edge per document.

1. Oversized buckets, caused by large duplicate groups, are reduced first. Each member is assigned to one pivot, so
   the work is linear, and a bucket whose members all end up connected needs no further processing.
2. The rest is processed exhaustively: any two nodes of different components that share a bucket also share a tile.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from parcelshift.functions.columns import alias_columns
from parcelshift.llm.components import connected_components
from parcelshift.llm.corpus import join_decisions, document_key
from parcelshift.llm.signatures import SimilarityConfig
from parcelshift.operators.joins import lookup_join, semi_join
from parcelshift.sources.scratch import Save, materialize, workspace

# A document uses one slot of a block's capacity per this many shingles, rounded up.
_SHINGLES_PER_SLOT = 1024


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_seats: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return each input row's id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if that is the row's
    own id. Texts are compared in full, and null, empty and blank texts never match. ``component_id`` is null only if
    all ids in the component are null. Rows that share an id are evaluated on their own texts, and duplicate rows get
    identical results. Other columns are ignored. A task holds two blocks of about ``block_seats`` documents; this
    setting does not affect the results.
    """
    with workspace(docs.sparkSession) as save:
        grouped = _assign_duplicate_groups(
            docs, id_column, text_column, similarity, block_seats, save
        )
        component_ids = grouped.groupBy("group").agg(F.min("id").alias("component_id"))
        result = lookup_join(grouped, component_ids, ["group"], "inner").select(
            col("id").alias(id_column),
            "n_shingles",
            "component_id",
            expr("id <=> component_id AS kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    block_seats: int = 1024,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicates`` component, with all its columns.

    Null ids sort last, a text hash breaks ties, and rows with the same id and text are deduplicated.
    """
    with workspace(docs.sparkSession) as save:
        grouped = _assign_duplicate_groups(
            docs, id_column, text_column, similarity, block_seats, save
        )
        first_key = expr("min(struct(isnull(id), id, key)).key AS key")
        kept_keys = materialize(grouped.groupBy("group").agg(first_key).drop("group"))
    return join_decisions(
        docs, document_key(id_column, text_column), kept_keys, "left_semi", once=True
    ).select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    similarity: SimilarityConfig,
    block_seats: int,
    save: Save,
) -> DataFrame:
    """Return each row's ``id``, ``key`` and ``n_shingles``, with a ``group`` that identifies its component."""
    key = document_key(id_column, text_column)
    sketched = docs.select(
        col(id_column).alias("id"),
        key.alias("key"),
        similarity.sketch(text_column).alias("s"),
    )
    sketches = save(sketched.select("id", "key", "s.*"))
    nodes = save(
        sketches.filter("n_shingles > 0")
        .dropDuplicates(["content"])
        .select(
            monotonically_increasing_id().alias("node"),
            "content",
            "key",
            "n_shingles",
            "signature",
        )
    )
    # Signatures are small on disk but each explodes into many rows, so repartition them first.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_entries = similarity.buckets(nodes.repartition(n_partitions, "node"))
    shared_buckets = (
        bucket_entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = save(
        lookup_join(
            bucket_entries, shared_buckets.hint("shuffle_hash"), ["bucket"], "left_semi"
        )
    )

    texts = docs.select(id_column, text_column)
    candidates = join_decisions(
        texts, key, semi_join(nodes, members, ["node"]), "inner"
    ).select("node", "n_shingles", "signature", col("row")[text_column].alias("text"))
    labels = _BucketClusterer(
        save(candidates.dropDuplicates(["node"])), similarity, block_seats, save
    ).components(members)
    groups = _with_component_labels(nodes, labels).select(
        "content", col("component").cast("string").cast("binary").alias("group")
    )
    empty_docs = sketches.filter("n_shingles = 0").withColumn("group", col("key"))
    grouped = lookup_join(sketches, groups, ["content"], "inner").unionByName(
        empty_docs
    )
    return save(grouped.select("id", "key", "n_shingles", "group"))


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.drop("component").join(labels, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


class _BucketClusterer:
    """Clusters members of shared buckets into connected components using their ``node``, ``signature`` and ``text``."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig,
        block_seats: int,
        save: Save,
    ) -> None:
        self._documents = documents
        self._similarity = similarity
        self._block_seats = block_seats
        self._save = save

    def components(self, members: DataFrame) -> DataFrame:
        labels = members.selectExpr("node", "node AS component").limit(0)
        prev_n_components = None
        for seed in count():
            members = self._save(
                self._unsettled(
                    _with_component_labels(members.select("bucket", "node"), labels),
                    seed,
                )
            )
            oversized = members.filter(col("n_members") > self._block_seats)
            n_components = oversized.select("component").distinct().count()
            if n_components == 0 or (
                prev_n_components is not None and 2 * n_components > prev_n_components
            ):
                break
            labels = self._link(self._seats_with_pivots(oversized), labels)
            prev_n_components = n_components
        return self._link(self._seats_with_all_strangers(members, labels), labels)

    @staticmethod
    def _unsettled(members: DataFrame, seed: int) -> DataFrame:
        """Return members of multi-component buckets, with the bucket's size, ``largest`` component and ``pivot``."""
        component_stats = members.groupBy("bucket", "component").agg(
            *alias_columns(n="count(*)", pivot=f"min_by(node, xxhash64(node, {seed}))")
        )
        bucket_stats = component_stats.groupBy("bucket").agg(
            *alias_columns(
                n_parts="count(*)",
                n_members="sum(n)",
                largest="max(struct(n, component)).component",
                pivot=f"min_by(pivot, xxhash64(pivot, {seed}))",
            )
        )
        return lookup_join(
            members, bucket_stats.filter("n_parts > 1"), ["bucket"], "inner"
        ).withColumn("lot", xxhash64("pivot", lit(seed)))

    def _seats_with_pivots(self, members: DataFrame) -> DataFrame:
        """Assign each node to a tile with the pivot it shares the most buckets with."""
        pivot_counts = members.filter("node != pivot").groupBy("node", "pivot").count()
        blocks = self._blocks(
            pivot_counts.groupBy("node").agg(
                expr("max(struct(count, pivot)).pivot AS home")
            )
        )
        return blocks.selectExpr(
            "explode(array(node, home)) AS node", "block AS tile"
        ).distinct()

    def _seats_with_all_strangers(
        self, members: DataFrame, labels: DataFrame
    ) -> DataFrame:
        """Assign nodes to tiles that cover every pair that shares a bucket and may be in different components.

        Nodes that share buckets usually share a block. A large component gets dedicated blocks, which are not
        paired with each other for buckets where it is the largest component.
        """
        large_components = (
            labels.groupBy("component")
            .count()
            .filter(col("count") >= self._block_seats)
        )
        node_pivots = members.groupBy("node", "component").agg(
            min_by("pivot", "lot").alias("pivot")
        )
        blocking_keys = lookup_join(
            node_pivots, large_components, ["component"]
        ).selectExpr("node", "nvl2(count, ~component, pivot) AS home")
        assignments = members.join(self._blocks(blocking_keys), "node")
        assignments = self._save(
            assignments.selectExpr(
                "bucket", "node", "block", "component != largest AS apart"
            )
        )

        def assign_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = lookup_join(
                left,
                right.selectExpr("bucket", "block AS other").distinct(),
                ["bucket"],
                "inner",
            )
            return joined.selectExpr(
                "node", "xxhash64(least(block, other), greatest(block, other)) AS tile"
            )

        outside_largest = assignments.filter("apart")
        in_largest = assignments.filter("NOT apart")
        return (
            assign_tiles(assignments, outside_largest)
            .union(assign_tiles(outside_largest, in_largest))
            .distinct()
        )

    def _blocks(self, blocking_keys: DataFrame) -> DataFrame:
        """Hash-partition the nodes of each blocking key (``home``) into enough blocks for their count and length."""
        slots = self._documents.select(
            "node", ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("seats")
        )
        sized_nodes = self._save(blocking_keys.join(slots, "node"))
        block_counts = sized_nodes.groupBy("home").agg(
            ceil(F.sum("seats") / self._block_seats).alias("n_blocks")
        )
        return lookup_join(sized_nodes, block_counts, ["home"], "inner").selectExpr(
            "node", "home", "xxhash64(home, pmod(xxhash64(node), n_blocks)) AS block"
        )

    def _link(self, assignments: DataFrame, labels: DataFrame) -> DataFrame:
        """Compare the nodes within each tile and return the updated component labels."""
        similarity = self._similarity
        tiles = lookup_join(
            assignments,
            _with_component_labels(self._documents, labels),
            ["node"],
            "inner",
        ).groupBy("tile")
        edges = tiles.applyInArrow(
            lambda tile: similarity.link(tile), "node long, component long"
        )
        return connected_components(edges.unionByName(labels), self._save)
