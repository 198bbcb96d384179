"""Near-duplicate clustering with similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets collapse into one node. Nodes whose sketches match in a band share
a bucket, and buckets are never expanded into all pairs:

1. Each member is verified against the bucket's pivot, the node with the smallest id. This resolves
   buckets of size two and connects a near-duplicate group of any size with one edge per member.
2. Members of larger buckets go through an exact prefix filter to find edges between the components
   found so far, which prunes those that share only boilerplate. The rest are verified in tiles
   that return only the edges that merge components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm import arrays
from shelfspark.llm.components import connected_components, local_components
from shelfspark.llm.corpus import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    checkpoint,
    build_and_checkpoint,
)
from shelfspark.llm.sketches import shingle_sets, similarity_sketches
from shelfspark.llm.tiles import apply_in_tiles
from shelfspark.operators.lookup import join_with_key_counts
from shelfspark.operators.sizing import shuffle_partitions

# Keep only the low bytes of each sketch value. Collisions can add candidates but never lose any.
_SKETCH_DTYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle; a shorter text becomes a single shingle.
        percent: minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        bands, band_size: sketch dimensions. A pair with similarity ``s`` shares no band with a
            probability of about ``(1 - s ** band_size) ** bands``: by default 3e-7 at 0.75 and 7e-10 at 0.8.
        tile_shingles: approximate maximum number of shingles per side that a task verifies at once.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_size: int = 4
    tile_shingles: int = 250_000

    def holds(
        self, overlap: Column | np.ndarray, sum_of_sizes: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check in integer arithmetic whether two sets sharing ``overlap`` shingles meet the Jaccard threshold."""
        return overlap * 100 >= (sum_of_sizes - overlap) * self.percent


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by the connected components of their similarity graph.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Every edge is verified on the
    full sets of 64-bit shingle hashes.

    Null texts and texts without words have an empty shingle set and match nothing. Duplicate rows get the
    same result. Null ids sort last, so a cluster's id is null only if it has no other id. Different texts
    with the same id are evaluated separately, and other columns are ignored.
    Long texts are not truncated, and empty input gives an empty result.

    Returns:
        For each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its cluster)
        and ``kept`` (whether the two ids are equal).
    """
    return _with_representatives(docs, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("leader.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`find_near_duplicates`.

    The cluster's first document is kept; ties between its duplicate rows go to the smallest JSON representation.
    """
    is_representative = (F.col("id_key") == F.col("leader.id_key")) & (
        F.col("text_key") == F.col("leader.text_key")
    )
    duplicate_keys = (
        _with_representatives(docs, similarity)
        .filter(~is_representative)
        .select(DOC_KEY)
        .distinct()
    )
    dedup_window = Window.partitionBy(DOC_KEY).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = (
        select_keyed_rows(docs)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return deduplicated.join(duplicate_keys, DOC_KEY, "left_anti").select("row.*")


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, id and set size, plus its cluster representative's key and id as ``leader``."""
    schema = "doc_id long, id_key long, text_key long, n_shingles long, set_id binary, sketch binary"
    sketched = checkpoint(
        select_keyed_texts(docs).mapInArrow(
            partial(_compute_sketches, similarity), schema
        )
    )
    representatives = build_and_checkpoint(
        sketched, partial(_find_set_representatives, docs, similarity)
    )
    rows = join_with_key_counts(
        sketched.drop("sketch"), representatives, "set_id", "left", spread_by=["id_key"]
    )
    return rows.withColumn("leader", F.coalesce("leader", F.struct(*DOC_KEY, "doc_id")))


def _find_set_representatives(
    docs: DataFrame, similarity: SimilarityConfig, sketched: DataFrame
) -> DataFrame:
    """Return the representative (``leader``) and ``n_rows`` for each ``set_id`` with multiple rows or an edge."""
    sets = sketched.filter("n_shingles > 0").groupBy("set_id")
    sets = sets.agg(
        F.min(F.struct(*DOC_KEY, "doc_id", "sketch")).alias("first"),
        F.count("*").alias("n_rows"),
    )
    nodes = checkpoint(
        sets.select(
            F.monotonically_increasing_id().alias("node"), "set_id", "n_rows", "first.*"
        )
    )

    candidates = checkpoint(
        _with_shingle_sets(_find_candidates(nodes, similarity), docs, similarity)
    )
    pivot_components = connected_components(_find_pivot_edges(candidates, similarity))
    pending = _with_components(
        candidates.filter("is_crowded").select("node", "n_shingles", "shingles"),
        pivot_components,
    )
    components = connected_components(
        pivot_components.union(_find_remaining_edges(checkpoint(pending), similarity))
    )

    members = (
        nodes.drop("sketch")
        .join(components, "node", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
    )
    members = checkpoint(
        members.withColumns(
            {"component": F.coalesce("component", "node"), "copies": F.col("n_rows")}
        )
    )
    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("leader")
    representatives = checkpoint(
        members.groupBy("component").agg(first_doc, F.count("*").alias("n_rows"))
    )
    joined = join_with_key_counts(
        members.drop("n_rows"), representatives, "component", spread_by=["node"]
    )
    return joined.selectExpr("set_id", "leader", "copies AS n_rows")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sketch_size = similarity.bands * similarity.band_size
    for batch in arrays.pieces(batches):
        shingles, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        sketches = similarity_sketches(shingles, offsets, sketch_size).astype(
            _SKETCH_DTYPE
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", *DOC_KEY)},
                "n_shingles": np.diff(offsets),
                "set_id": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "sketch": arrays.binary_array(
                    sketches,
                    np.arange(len(offsets)) * sketch_size * _SKETCH_DTYPE.itemsize,
                ),
            }
        )


def _buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per node and band, with the document key and LSH ``bucket``."""
    width = similarity.band_size * _SKETCH_DTYPE.itemsize
    bands = nodes.withColumn("band", F.explode(F.lit(list(range(similarity.bands)))))
    return bands.selectExpr(
        "node",
        *DOC_KEY,
        f"xxhash64(band, substring(sketch, band * {width} + 1, {width})) bucket",
    )


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes that share a bucket with another node.

    Each row has the ``pivots`` of the node's buckets, ``n_rows`` (the size of the largest bucket it is the
    pivot of) and ``is_crowded`` (whether any of its buckets has more than two members).
    """
    bucketed = _buckets(nodes, similarity)
    buckets = bucketed.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n_rows")
    )
    members = join_with_key_counts(
        bucketed, checkpoint(buckets.filter("n_rows > 1")), "bucket", spread_by=["node"]
    )
    return members.groupBy(DOC_KEY).agg(
        F.min("node").alias("node"),
        F.expr("collect_set(nullif(pivot, node)) AS pivots"),
        F.expr("max(if(pivot = node, n_rows, 0)) AS n_rows"),
        F.expr("max(n_rows) > 2 AS is_crowded"),
    )


def _with_shingle_sets(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``shingles`` to the nodes, recomputed because texts are smaller than their sets and few are needed."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.pieces(batches):
            values, offsets = shingle_sets(batch["text"], similarity.shingle_words)
            shingles = arrays.list_array(values.view(np.int64), offsets)
            yield batch.drop_columns("text").append_column("shingles", shingles)

    node_texts = (
        select_keyed_texts(docs)
        .drop("doc_id")
        .dropDuplicates(DOC_KEY)
        .join(nodes, DOC_KEY)
        .drop(*DOC_KEY)
    )
    schema = (
        node_texts.drop("text")
        .withColumn("shingles", F.lit(None).cast("array<long>"))
        .schema
    )
    return node_texts.mapInArrow(compute_shingles, schema).withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )


def _find_pivot_edges(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the (node, pivot) pairs that meet the similarity threshold."""
    pairs = candidates.select("node", "shingles", F.explode("pivots").alias("pivot"))
    pivots = candidates.selectExpr(
        "node AS pivot", "if(n_rows > 0, shingles, NULL) AS theirs", "n_rows"
    )
    overlap = F.size(F.array_intersect("shingles", "theirs")).cast("long")
    is_similar = similarity.holds(
        overlap, F.expr("bigint(size(shingles)) + size(theirs)")
    )
    return (
        join_with_key_counts(pairs, pivots, "pivot", spread_by=["node"])
        .filter(is_similar)
        .select("node", "pivot")
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_prefix_edges(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges that connect any two similar nodes in different components through a shared prefix shingle.

    Such a pair can only share shingles that occur in multiple components. With shingles sorted rarest first,
    two similar sets overlap before either has less than ``percent`` of its size left. Each shingle is
    encoded as a negative id derived from the smallest node containing it, so a whole passage yields one edge.
    """
    postings = nodes.select(
        "node", "component", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_rows"),
        (-1 - F.min("node")).alias("stand_in"),
        F.expr("min(component) < max(component) AS is_shared"),
    )
    shared = join_with_key_counts(
        postings,
        checkpoint(shingle_stats.filter("is_shared")),
        "shingle",
        spread_by=["node"],
    )
    by_frequency = shared.groupBy("node", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("n_rows", "stand_in"))).alias("shared")
    )
    prefix_length = F.expr(
        f"int(size(shared) - (n_shingles * {similarity.percent} + 99) div 100 + 1)"
    )
    prefix = F.slice(F.col("shared.stand_in"), 1, F.greatest(prefix_length, F.lit(0)))
    return by_frequency.select("node", F.explode(F.array_distinct(prefix)))


def _find_remaining_edges(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges that connect the components of all similar pairs in ``nodes``.

    Nodes connected by prefix edges form a group. Any edge between two components has an endpoint outside
    the group's largest component, so only the nodes outside it are compared against the group.
    """
    groups = connected_components(_find_prefix_edges(nodes, similarity)).filter(
        "node >= 0"
    )
    grouped = checkpoint(
        nodes.join(groups.withColumnRenamed("component", "group"), "node")
    )
    sizes = grouped.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.expr("max_by(component, count) largest"), F.sum("count").alias("n_rows")
    )
    join_sides = join_with_key_counts(
        grouped, checkpoint(largest), "group", spread_by=["node"]
    ).selectExpr(
        "group",
        "node AS member",
        "component",
        "n_shingles",
        "shingles",
        "explode(if(component = largest, array(false), array(false, true))) AS is_probe",
    )
    return apply_in_tiles(
        join_sides,
        partial(_verify_tile, similarity),
        "node long, component long",
        capacity=similarity.tile_shingles,
        weight="n_shingles",
        min_tiles=2 * shuffle_partitions(nodes.sparkSession),
    )


def _verify_tile(
    similarity: SimilarityConfig, probes: pa.Table, targets: pa.Table
) -> pa.Table:
    """Return a spanning forest of a tile's probe-target matches, using an inverted index of the targets."""
    shingles, target_rows = arrays.list_view(targets["shingles"].combine_chunks())
    order = np.argsort(shingles)
    shingles = shingles[order]
    target_rows = target_rows[order]
    sizes = targets["n_shingles"].to_numpy()
    initial_labels = targets["component"].to_numpy()

    labels = initial_labels.copy()
    edges = [np.zeros((2, 0), np.int64)]
    for component, probe_set in zip(
        probes["component"].to_pylist(), probes["shingles"].to_numpy()
    ):
        starts = np.searchsorted(shingles, probe_set)
        ends = np.searchsorted(shingles, probe_set, side="right")
        overlap = np.bincount(
            target_rows[arrays.concat_ranges(starts, ends - starts)],
            minlength=len(sizes),
        )
        matched_labels = np.unique(
            labels[similarity.holds(overlap, sizes + len(probe_set))]
        )
        labels[np.isin(labels, matched_labels)] = component
        edges.append(
            np.stack([matched_labels, np.full_like(matched_labels, component)])
        )
    return pa.table(list(local_components(*np.hstack(edges))), ["node", "component"])
