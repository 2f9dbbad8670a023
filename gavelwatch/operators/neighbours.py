"""k-nearest-neighbour search over sequences, using Euclidean distance on all scaled values.

Sequences are sorted in a locality-preserving order and split into blocks of equal, bounded size.
Each task compares two blocks and emits only the top candidates per sequence, so its work is bounded
and dense regions cannot cause skew. Full sequences are spilled to the executor's local disk and
compared a few megabytes at a time, so their memory use does not grow with the block size.

* The approximate search only compares sequences within the same block, along several shifted Z-order curves.
  Its cost is O(n log n).
* The exact search sorts sequences by their ``PivotIndex`` cell. Searching a sequence's own block gives a search
  radius, and the index returns the cells within that radius. Only those cells are probed, using a sketch of one
  byte per value. Full sequences are shuffled only for the few pairs that the sketches cannot rule out. The more
  similar the bots are, the fewer cells are probed; for bots that differ by pure noise, it is about a tenth.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gavelwatch.functions import distances
from gavelwatch.functions.arrow import (
    SpilledChunks,
    StepBatch,
    set_aside,
    to_list_array,
)
from gavelwatch.functions.sql import to_columns
from gavelwatch.operators.ordering import add_row_numbers
from gavelwatch.operators.pivot_index import CELL_ROWS, PivotIndex, build_index
from gavelwatch.operators.sequences import materialize_packed
from gavelwatch.operators.skew import (
    lookup_join,
    salted_join,
    task_count,
    coalesce_for_partial_agg,
)
from gavelwatch.session import small_batches
from gavelwatch.sources.frames import union_all
from gavelwatch.sources.scratch import materialize

NUM_NEIGHBOURS = 5

# Block size grows with the square root of the row count, within these bounds. The exact search uses
# larger blocks because it shuffles a query's sketch once for every block that the query probes.
BLOCK_ROWS = (64, 2048)
EXACT_BLOCK_ROWS = (512, 4096)

# A query may match thousands of cells, so probes are planned for this many queries at a time.
_PLANNED_ROWS = 128

_PAIR_SCHEMA = "bidder_id STRING, neighbour_id STRING, distance DOUBLE"

# A query or candidate row, keyed by the probed block (visited) and a salt (party). Candidates have a null radius.
_PROBE_COLUMNS = ["visited", "party", "bidder_id", "radius"]


def find_nearest_neighbours(
    sequences: DataFrame,
    scale: Sequence[float],
    k: int = NUM_NEIGHBOURS,
    *,
    exact: bool = True,
    block_rows: int | None = None,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return ``(bidder_id, rank, neighbour_id, distance)`` for the ``k`` nearest neighbours of each sequence.

    ``sequences`` must be a materialized table of unscaled, non-empty sequences, packed or not. The lower id wins ties.
    """
    num_sequences = sequences.count()
    if block_rows is None:
        factor, (min_rows, max_rows) = (
            (16, EXACT_BLOCK_ROWS) if exact else (8, BLOCK_ROWS)
        )
        block_rows = min(max(factor * math.isqrt(num_sequences), min_rows), max_rows)
    search = _NeighbourSearch(
        1.0 / np.asarray(scale),
        k,
        num_sequences,
        blocks=max(1, math.ceil(num_sequences / block_rows)),
    )

    points = sequences.select("bidder_id", "steps")
    if search.blocks == 1:
        pairs = search.within_blocks(
            points.selectExpr("*", "0 AS curve", "0 AS block"), curves=1
        )
    else:
        points = materialize_packed(points, len(scale))
        # Both searches materialize their UDF output, so no Python UDF runs in an action outside this context.
        with small_batches(sequences.sparkSession):
            pairs = _deduplicate_pairs(
                search.exact(points, cell_rows) if exact else search.approximate(points)
            )
    return _top_k_neighbours(pairs, k)


def _group_by_probe(rows: DataFrame) -> GroupedData:
    repartitioned = rows.toDF(*rows.columns).repartition(
        task_count(rows.sparkSession), "visited", "party"
    )
    return repartitioned.groupBy("visited", "party")


def _group_cells_by_block(
    rows: np.ndarray,
    cells: np.ndarray,
    sizes: np.ndarray,
    block_rows: int,
    own_blocks: np.ndarray,
) -> pa.Array:
    """Group each query's cells by the blocks that contain them, excluding the query's own block."""
    cell_ends = sizes.cumsum()
    first_blocks = ((cell_ends - sizes) // block_rows)[cells]
    block_counts = ((cell_ends - 1) // block_rows)[cells] - first_blocks + 1
    blocks = np.repeat(
        first_blocks - (block_counts.cumsum() - block_counts), block_counts
    ) + np.arange(block_counts.sum())
    rows = np.repeat(rows, block_counts)
    cells = np.repeat(cells, block_counts)
    rows, cells, blocks = np.array([rows, cells, blocks], np.int32)[
        :, blocks != own_blocks[rows]
    ]
    group_starts = np.flatnonzero(
        np.diff(rows, prepend=-1) | np.diff(blocks, prepend=-1)
    )
    cell_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(cells)).astype(np.int32), cells
    )
    probes = pa.StructArray.from_arrays(
        [blocks[group_starts], cell_lists], ["visited", "cells"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[group_starts], np.arange(len(own_blocks) + 1)).astype(
            np.int32
        ),
        probes,
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("bidder_id", "neighbour_id").agg(
        *to_columns("min(distance) AS distance")
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY bidder_id ORDER BY distance, neighbour_id) AS rank"
    return pairs.selectExpr("bidder_id", rank_expr, "neighbour_id", "distance").filter(
        f"rank <= {k}"
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Generates candidate pairs among ``count`` points. UDF closures capture its field values, never ``self``."""

    weights: np.ndarray
    k: int
    count: int
    blocks: int

    @property
    def block_rows(self) -> int:
        return math.ceil(self.count / self.blocks)

    def approximate(self, points: DataFrame) -> DataFrame:
        """Return the top candidates from each point's own blocks. More blocks need more curves for the same recall."""
        curves = math.ceil(1.5 * math.log2(self.blocks))
        return materialize(
            self.within_blocks(self._with_blocks(points, curves), curves)
        )

    def exact(self, points: DataFrame, cell_rows: int) -> DataFrame:
        """Return candidate pairs that are guaranteed to include each point's true nearest neighbours."""
        weights = self.weights

        @F.arrow_udf("BINARY")
        def compute_sketch(steps: pa.Array) -> pa.Array:
            return distances.sketches(
                StepBatch.from_arrow(steps, len(weights)), weights
            )

        index, indexed_points = build_index(points, weights, self.count, cell_rows)
        cell_ranges = {
            "cell": np.arange(len(index.sizes)),
            "start": index.sizes.cumsum() - index.sizes,
            "size": index.sizes,
        }
        # Hash each point to a position in its cell's range, so that a large cell is spread over several blocks.
        block_id = F.expr(
            f"int((start + pmod(xxhash64(bidder_id, 'place'), size)) DIV {self.block_rows})"
        )
        with_ranges = indexed_points.join(
            F.broadcast(points.sparkSession.createDataFrame(pa.table(cell_ranges))),
            "cell",
        )
        points = materialize(
            with_ranges.withColumns(
                {"block": block_id, "sketch": compute_sketch("steps")}
            ).drop("start", "size")
        )
        local_pairs = materialize(
            self.within_blocks(points.selectExpr("*", "0 AS curve"), curves=1)
        )
        radius_expr = f"if(count(*) = {self.k}, max(distance), NULL) AS radius"
        radii = local_pairs.groupBy("bidder_id").agg(
            *to_columns(radius_expr, "max(neighbour_id) AS last_id")
        )
        # A point with k duplicates of lower id can only be a neighbour of its own duplicates.
        candidates = lookup_join(
            points,
            radii.filter("radius = 0 AND last_id < bidder_id"),
            ["bidder_id"],
            "left_anti",
        )
        queries = points.join(radii, "bidder_id", "left").fillna(math.inf, "radius")
        pair_dfs = [
            local_pairs.join(radii.filter("radius = 0"), "bidder_id", "left_anti")
        ]
        pair_dfs.append(
            self._in_other_blocks(queries.filter("radius > 0"), candidates, index)
        )
        if not local_pairs.filter("distance = 0").isEmpty():
            pair_dfs.append(self._among_copies(queries.filter("radius = 0"), points))
        return union_all(pair_dfs)

    def within_blocks(self, points: DataFrame, curves: int) -> DataFrame:
        """Return each point's nearest neighbours within its ``block`` on each ``curve``."""
        weights, k = self.weights, self.k

        def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with set_aside(batches) as block:
                yield from distances.find_nearest_in_chunks(block, block, weights, k)

        return (
            points.selectExpr(
                "curve", "block", "bidder_id", "steps", "double('inf') AS radius"
            )
            .repartition(
                min(task_count(points.sparkSession), curves * self.blocks),
                "curve",
                "block",
            )
            .groupBy("curve", "block")
            .applyInArrow(search_block, _PAIR_SCHEMA)
        )

    def _with_blocks(self, points: DataFrame, curves: int) -> DataFrame:
        """Return one row per point and ``curve``, with the point's ``block`` on that curve."""
        weights = self.weights

        @F.arrow_udf("ARRAY<BIGINT>")
        def compute_keys(steps: pa.Array) -> pa.Array:
            batch = StepBatch.from_arrow(steps, len(weights))
            return to_list_array(distances.compute_z_order_keys(batch, weights, curves))

        keyed = materialize(points.withColumn("keys", compute_keys("steps")))
        curve_keys = keyed.selectExpr("bidder_id", "posexplode(keys) AS (curve, key)")
        ranked = add_row_numbers(curve_keys, ["curve"], ["key", "bidder_id"], "place")
        block_expr = f"int((place - 1) * {self.blocks} DIV {self.count}) AS block"
        return keyed.drop("keys").join(
            ranked.selectExpr("bidder_id", "curve", block_expr), "bidder_id"
        )

    def _in_other_blocks(
        self, query_points: DataFrame, points: DataFrame, index: PivotIndex
    ) -> DataFrame:
        """Return the nearest neighbours within each query's ``radius`` from every other block that may contain one."""
        weights = self.weights
        k = self.k
        block_rows = self.block_rows

        @F.arrow_udf("ARRAY<STRUCT<visited: INT, cells: ARRAY<INT>>>")
        def plan_probes(
            steps: pa.Array, radii: pa.Array, own_blocks: pa.Array
        ) -> pa.Array:
            plans = []
            for i, chunk in enumerate(
                StepBatch.from_arrow(steps, len(weights)).chunks(_PLANNED_ROWS)
            ):
                chunk_radii, chunk_blocks = (
                    array.slice(i * _PLANNED_ROWS, len(chunk)).to_numpy()
                    for array in (radii, own_blocks)
                )
                plans.append(
                    _group_cells_by_block(
                        *index.cells_in_reach(chunk, chunk_radii),
                        index.sizes,
                        block_rows,
                        chunk_blocks,
                    )
                )
            return pa.concat_arrays(plans)

        def prefilter(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if not len(queries) or not len(candidates):
                return queries.select(_PROBE_COLUMNS)[:0]
            tables_with_masks = zip(
                (queries, candidates),
                distances.prefilter_by_radius(queries, candidates, len(weights)),
            )
            return pa.concat_tables(
                table.select(_PROBE_COLUMNS).filter(mask)
                for table, mask in tables_with_masks
            )

        def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with set_aside(batches) as spilled:
                query_chunks = SpilledChunks(
                    spilled.pieces, lambda rows: rows["radius"].is_valid()
                )
                candidate_chunks = SpilledChunks(
                    spilled.pieces, lambda rows: rows["radius"].is_null()
                )
                yield from distances.find_nearest_in_chunks(
                    query_chunks, candidate_chunks, weights, k
                )

        probe_plan = plan_probes("steps", "radius", "block").alias("visits")
        planned_queries = materialize(
            query_points.select("bidder_id", "sketch", "radius", probe_plan)
        )
        probes = planned_queries.selectExpr("* EXCEPT (visits)", "inline(visits)")
        # Salt the probes: a block is replicated once per block_rows queries, whichever blocks they come from.
        salt_counts = materialize(
            probes.groupBy("visited").agg(
                *to_columns(f"int(ceil(count(*) / {block_rows})) AS parties")
            )
        )
        salt = F.expr("int(pmod(xxhash64(bidder_id, 'party'), parties))")
        queries = lookup_join(probes, salt_counts, ["visited"], "inner").withColumn(
            "party", salt
        )
        block_points = points.selectExpr(
            "block AS visited", "cell", "bidder_id", "sketch", "double(NULL) AS radius"
        )
        all_salts = F.expr("explode(sequence(0, parties - 1))")
        candidates = lookup_join(
            block_points, salt_counts, ["visited"], "inner"
        ).withColumn("party", all_salts)
        cogrouped = _group_by_probe(queries).cogroup(_group_by_probe(candidates))
        prefiltered = materialize(
            cogrouped.applyInArrow(prefilter, queries.select(_PROBE_COLUMNS).schema)
        )
        with_steps = prefiltered.join(points.select("bidder_id", "steps"), "bidder_id")
        return materialize(
            _group_by_probe(with_steps).applyInArrow(search_group, _PAIR_SCHEMA)
        )

    def _among_copies(self, duplicates: DataFrame, points: DataFrame) -> DataFrame:
        """Pair each point that has at least ``k`` duplicates with the lowest ids among them; no search is needed."""
        lowest_ids = (
            coalesce_for_partial_agg(points)
            .selectExpr(
                "steps",
                "bidder_id",
                "row_number() OVER (PARTITION BY steps ORDER BY bidder_id) AS place",
            )
            .filter(f"place <= {self.k + 1}")
            .groupBy("steps")
            .agg(*to_columns("collect_list(bidder_id) AS lowest"))
        )
        return (
            salted_join(
                duplicates.select("bidder_id", "steps"), lowest_ids, ["steps"], "inner"
            )
            .selectExpr(
                "bidder_id", "explode(lowest) AS neighbour_id", "0D AS distance"
            )
            .filter("neighbour_id != bidder_id")
        )
