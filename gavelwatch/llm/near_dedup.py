"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

Two texts share an edge when their signatures match in an LSH band and their similarity meets the threshold.
Clusters are the connected components of that graph. They are found without enumerating candidate pairs:

1. Exact duplicates are collapsed first, so they neither add work nor lower each other's IDF weights.
2. A text with too much weight in shingles unique to it cannot meet the threshold and is pruned.
   In the remaining texts those shingles are merged into one element, which preserves every similarity.
3. Each LSH bucket has a pivot, its most typical text, and every member is compared with it.
4. Members left outside the bucket's largest cluster (probes) are also compared with the other members.

Comparisons run in tiles of bounded size, so a bucket of any size is spread across many tasks. Step 3 is linear.
Step 4 costs O(probes * members) per bucket, but is needed to avoid missing edges.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavelwatch.functions.arrow import to_list_array, to_matrix
from gavelwatch.functions.sql import to_columns
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.shingles import Shingles, deduplicate_texts, count_shared_shingles
from gavelwatch.llm.weighted_minhash import WeightedMinHashSampler
from gavelwatch.llm.words import (
    list_array,
    list_offsets,
    lengths_to_offsets,
    segment_sums,
)
from gavelwatch.operators.components import connected_components
from gavelwatch.operators.skew import salted_join, task_count
from gavelwatch.sources.scratch import release, scratch_scope

_VECTORS_SCHEMA = (
    "text_id BIGINT, total DOUBLE, shared DOUBLE, rarity DOUBLE, size BIGINT, "
    "hashes ARRAY<BIGINT>, weights ARRAY<DOUBLE>, bands ARRAY<BIGINT>"
)

# Minimum tile size in shingles. Smaller tiles are not worth the overhead.
_MIN_TILE_SIZE = 2**13

# Weight sums have floating-point error, so a similarity this close to the threshold counts as meeting it.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares a band with probability 0.99995, and more similar
    pairs with higher probability. ``tile_shingles`` only limits the size of the comparison tasks.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    tile_shingles: int = 2**18

    def is_reached(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether ``overlap / union`` meets the threshold."""
        return (overlap > 0) & (overlap >= (self.threshold - _TOLERANCE) * union)


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, class_size)`` for every row. ``class_id`` is the cluster's smallest ``doc_id``.

    Null text is treated as empty. Texts with no words are clustered together only if they are identical.
    Duplicate rows count towards ``class_size``. ``class_id`` is null only if every id in the cluster is null.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    return _assign_clusters(docs, similarity).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with all columns unchanged, choosing the smallest id and then the smallest text digest."""
    members = materialize_large(
        _assign_clusters(docs, similarity)
        .filter("class_size > 1")
        .selectExpr(
            "struct(isnull(doc_id) AS lacks_id, doc_id, digest) AS key", "component"
        )
        .distinct()
    )
    representative_keys = (
        members.groupBy("component").agg(F.min("key").alias("key")).select("key")
    )
    key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", _text_digest())
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    # Rows with the same key can differ only in other columns, so break ties by row hash.
    representatives = (
        keyed_docs.join(materialize_large(representative_keys), "key", "left_semi")
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return (
        keyed_docs.join(members, "key", "left_anti")
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = deduplicate_texts(docs.select(sanitize_text()))
    vectors = _compute_signatures(texts, similarity)
    with scratch_scope() as retain:
        components = retain(_find_text_components(vectors, similarity))
    labels = texts.join(components, "text_id", "left").selectExpr(
        "digest", "nvl(component, text_id) AS component"
    )
    digests = materialize_large(docs.select("doc_id", _text_digest()))
    labeled_docs = materialize_large(salted_join(digests, labels, ["digest"], "inner"))
    clusters = materialize_large(
        labeled_docs.groupBy("component").agg(
            *to_columns("min(doc_id) AS class_id", "count(*) AS class_size")
        )
    )
    release(texts, vectors, components, digests)
    return salted_join(labeled_docs, clusters, ["component"], "inner")


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shared shingles, their weights and the LSH band keys of every text that may have a near duplicate."""
    n_texts = texts.count()
    sampler = WeightedMinHashSampler(similarity.bands, similarity.rows)

    def compute_block(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        return _compute_block_signatures(
            block, shingle_counts, n_texts, similarity, sampler
        )

    frequencies = count_shared_shingles(texts, similarity.shingle_words)
    blocks = texts.select("block", "text_id", "text").groupBy("block")
    vectors = materialize_large(
        blocks.cogroup(frequencies.groupBy("block")).applyInArrow(
            compute_block, _VECTORS_SCHEMA
        )
    )
    release(frequencies)
    return vectors


def _compute_block_signatures(
    block: pa.Table,
    shingle_counts: pa.Table,
    n_texts: int,
    similarity: SimilarityConfig,
    sampler: WeightedMinHashSampler,
) -> pa.Table:
    shingles = Shingles.of(block["text"].combine_chunks(), similarity.shingle_words)
    frequencies = shingles.frequencies(shingle_counts)
    weights = shingles.weights(frequencies, n_texts)
    is_shared = frequencies > 1
    total_weight = segment_sums(weights, shingles.offsets)
    shared_weight = segment_sums(weights * is_shared, shingles.offsets)
    candidates = np.flatnonzero(similarity.is_reached(shared_weight, total_weight))

    bands = np.empty((len(candidates), similarity.bands), np.int64)
    for row, text_idx in enumerate(candidates):
        indices = np.arange(shingles.offsets[text_idx], shingles.offsets[text_idx + 1])
        shared_indices = indices[is_shared[indices]]
        unique_indices = indices[~is_shared[indices]]
        # Merge the shingles unique to this text into the first one, which carries their combined weight.
        elements = np.append(shared_indices, unique_indices[:1])
        merged_weights = np.where(
            is_shared[elements], weights[elements], weights[unique_indices].sum()
        )
        bands[row] = sampler.band_keys(shingles.hashes[elements], merged_weights)

    offsets = lengths_to_offsets(is_shared)[shingles.offsets]
    return pa.table(
        {
            "text_id": block["text_id"].take(candidates),
            "total": total_weight[candidates],
            "shared": shared_weight[candidates],
            "rarity": total_weight[candidates] / np.diff(shingles.offsets)[candidates],
            "size": np.diff(offsets)[candidates] + similarity.bands,
            "hashes": list_array(offsets, shingles.hashes[is_shared]).take(candidates),
            "weights": list_array(offsets, weights[is_shared]).take(candidates),
            "bands": to_list_array(bands),
        }
    )


def _find_text_components(
    vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a materialized table of ``(text_id, component)`` for the texts that have at least one edge."""
    band_entries = vectors.selectExpr(
        "text_id", "size", "rarity", "explode(bands) AS band"
    )
    buckets = band_entries.groupBy("band").agg(
        *to_columns("min((rarity, text_id)).text_id AS pivot", "count(*) AS members")
    )
    pivots = materialize_large(buckets.filter("members > 1").select("band", "pivot"))
    # Merge buckets with the same pivot, so a text is compared with it once rather than once per band.
    members = materialize_large(
        salted_join(band_entries, pivots, ["band"], "inner")
        .select("pivot", "text_id", "size")
        .distinct()
    )

    with_pivots = members.selectExpr(
        "*", "text_id AS component", "text_id = pivot AS is_probe"
    )
    first_pass = connected_components(
        _find_component_edges(with_pivots, vectors, similarity)
    )
    with_probes = _mark_probes(members, first_pass)
    second_pass = connected_components(
        _find_component_edges(with_probes, vectors, similarity)
    )

    merges = second_pass.selectExpr("node AS component", "component AS merged")
    relabeled = salted_join(first_pass, merges, ["component"]).selectExpr(
        "node", "nvl(merged, component) AS component"
    )
    return materialize_large(
        relabeled.union(second_pass).distinct().withColumnRenamed("node", "text_id")
    )


def _mark_probes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Label non-pivot members with their ``component`` and flag those outside the bucket's largest one as probes."""
    non_pivots = members.filter("text_id != pivot")
    labels = components.withColumnRenamed("node", "text_id")
    labeled = materialize_large(
        non_pivots.join(labels, "text_id", "left").withColumn(
            "component", F.coalesce("component", "text_id")
        )
    )
    sizes = labeled.groupBy("pivot", "component").agg(F.sum("size").alias("size"))
    largest = materialize_large(
        sizes.groupBy("pivot").agg(F.max_by("component", "size").alias("largest"))
    )
    return salted_join(labeled, largest, ["pivot"], "inner").selectExpr(
        "*", "component != largest AS is_probe"
    )


def _find_component_edges(
    members: DataFrame, vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between components by comparing each pivot's probes with all of its members.

    Probes and members are each hash-partitioned into tiles, and every probe tile is paired with every member
    tile. Smaller tiles replicate more rows, so they are only as small as needed to give every task one pair.
    """
    aggregations = to_columns(
        "sum(size) FILTER (WHERE is_probe) AS probe_size",
        "sum(size) AS target_size",
        "count_if(is_probe) AS probe_texts",
        "count(*) AS target_texts",
        "min(component) < max(component) AS is_open",
    )
    n_tasks = task_count(members.sparkSession)
    tile_size = f"least(greatest(sqrt(probe_size / {n_tasks} * target_size), {_MIN_TILE_SIZE}), {similarity.tile_shingles})"
    count_exprs = (
        f"least(ceil({role}_size / {tile_size}), {role}_texts) AS {role}s"
        for role in ("probe", "target")
    )
    tile_counts = materialize_large(
        members.groupBy("pivot")
        .agg(*aggregations)
        .filter("is_open")
        .selectExpr("pivot", *count_exprs)
    )
    target_tiles = "transform(sequence(0, probes - 1), tile -> (tile, pmod(xxhash64(text_id), targets), false))"
    probe_tiles = "transform(sequence(0, targets - 1), tile -> (pmod(xxhash64(text_id), probes), tile, true))"
    tiles_type = (
        "ARRAY<STRUCT<probe_tile BIGINT, target_tile BIGINT, is_probe BOOLEAN>>"
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity)

    tile_keys = ("pivot", "probe_tile", "target_tile")
    return (
        salted_join(members, tile_counts, ["pivot"], "inner")
        .selectExpr(
            "pivot",
            "text_id",
            "component",
            f"inline(concat(cast({target_tiles} AS {tiles_type}), if(is_probe, cast({probe_tiles} AS {tiles_type}), array())))",
        )
        .join(vectors.drop("rarity", "size"), "text_id")
        .repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_edges, "a BIGINT, b BIGINT")
    )


def _find_tile_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of the edges between probes and targets, skipping pairs already in the same component."""
    batch = tile.combine_chunks().to_batches()[0]
    total_weight, shared_weight, labels = (
        batch[name].to_numpy().copy() for name in ("total", "shared", "component")
    )
    bands = to_matrix(batch["bands"], similarity.bands)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    encoded = pc.dictionary_encode(batch["hashes"].flatten())
    codes = list_array(list_offsets(batch["hashes"]), encoded.indices)
    weights = batch["weights"]
    probe_weights = np.zeros(len(encoded.dictionary))

    edges = []
    for probe in np.flatnonzero(is_probe):
        max_overlap = np.minimum(shared_weight, shared_weight[probe])
        is_candidate = (
            ~is_probe
            & (labels != labels[probe])
            & similarity.is_reached(
                max_overlap, total_weight + total_weight[probe] - max_overlap
            )
        )
        targets = np.flatnonzero(is_candidate)
        targets = targets[(bands[targets] == bands[probe]).any(axis=1)]
        if not len(targets):
            continue
        probe_codes = codes[probe].values.to_numpy()
        target_codes = codes.take(targets)
        probe_weights[probe_codes] = weights[probe].values.to_numpy()
        min_weights = np.minimum(
            probe_weights[target_codes.values.to_numpy()],
            weights.take(targets).values.to_numpy(),
        )
        probe_weights[probe_codes] = 0
        overlap = segment_sums(min_weights, target_codes.offsets.to_numpy())
        matched_labels = np.unique(
            labels[
                targets[
                    similarity.is_reached(
                        overlap, total_weight[targets] + total_weight[probe] - overlap
                    )
                ]
            ]
        )
        edges += [(labels[probe], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})
