"""Approximate nearest neighbours using balanced posting lists (after Chen et al., NeurIPS 2021).

The index has two levels. Each vector is assigned to the *cell* of its nearest centroid, and vectors
near a boundary are replicated to the adjacent cells. Executors then split each cell into fixed-size
*posting lists*, so the number of lists scales with the table. A query finds its nearest cells
through an in-memory graph, and probes only the cells and lists whose centroids are not much farther
away than the nearest cell's. Distances to the vectors in those lists are exact.

Cells are concatenated and split into equal-sized *shards*, so a skewed cell simply spans several
shards. Each task loads one shard and streams the queries against it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.arrays import run_start_mask, counts_to_offsets, places
from tallyworks.llm.centroids import CentroidGraph, fit_balanced_clusters
from tallyworks.llm.posting_lists import PostingListShard, divide, to_matrix
from tallyworks.llm.workers import map_batches, map_groups, broadcast_value
from tallyworks.operators.frames import union_all
from tallyworks.session import materialize

NUM_NEIGHBOURS = 10

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
# A posting or query row has one id and vector; a posting list row concatenates all of its members'.
_ROUTED_SCHEMA_TEMPLATE = (
    "shard int, cells array<int>, {} array<double>, ids array<bigint>, vector {}"
)
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class IndexSettings:
    """Index configuration. Only cell centroid fitting and tuning use sampling.

    There is one posting list per ``list_size`` vectors and one cell per ``cell_size`` vectors; once
    ``max_cells`` is reached, each cell gets more lists. Cell centroids are fitted on at most
    ``sample_values`` values (vectors times dimensions). A vector is assigned to at most
    ``replicas`` cells: its primary cell, and those whose boundary is closer than ``border`` times
    the distance between the two centroids. Unless a search is given probe settings, they are tuned
    to ``target_recall`` against the exact neighbours of ``tuning_queries`` queries.
    """

    list_size: int = 16
    cell_size: int = 256
    max_cells: int = 8192
    sample_values: int = 1 << 22
    replicas: int = 4
    border: float = 0.02
    shard_values: int = 1 << 20
    tuning_queries: int = 128
    target_recall: float = 0.97


@dataclass(frozen=True)
class ProbeSettings:
    """Search limits. A query probes up to ``probes`` cells within ``ratio`` times the distance to
    its nearest cell, and scans their posting lists within ``list_ratio`` times that distance.
    """

    probes: int
    ratio: float
    list_ratio: float = math.inf


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the Euclidean distance in
    double precision; ranks start at 1, and ties go to the smaller id. A query never matches its own
    id, and returns all candidates if there are fewer than ``k``.

    A query's candidates are the vectors of the same dimension; each dimension has its own index.
    Rows are skipped if their id is null, or if their vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate ids count once, at their minimum distance. Other columns are
    ignored, and empty input produces an empty result.
    """
    results = []
    for (dimensions,) in (
        _filter_valid_vectors(queries).select(F.size("vector")).distinct().collect()
    ):
        if index := build_index(
            vectors.filter(F.size("embedding") == dimensions), settings
        ):
            results.append(index.search(queries, k))
    return union_all(
        results
        or [
            _rank_top_k(
                vectors.sparkSession.createDataFrame([], _SEARCH_RESULT_SCHEMA), k
            )
        ]
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex | None:
    """Index all valid vectors. Return None if there are none; raise on mixed dimensions."""
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(F.size("vector")).count().take(2)
    if len(dimension_counts) > 1:
        raise ValueError("an index holds vectors of one length")
    if not dimension_counts:
        return None
    (dimensions, num_vectors), vector_type = (
        dimension_counts[0],
        dict(valid_vectors.dtypes)["vector"],
    )
    sample = _sample_by_hash(
        valid_vectors, num_vectors, max(settings.sample_values // dimensions, 1)
    )
    num_cells = min(math.ceil(num_vectors / settings.cell_size), settings.max_cells)
    graph = CentroidGraph(
        fit_balanced_clusters(to_matrix(sample["vector"], dimensions), num_cells)[0]
    )
    broadcast_graph = broadcast_value(vectors.sparkSession, graph)

    def assign_cells(batch):
        matrix = to_matrix(batch["vector"], dimensions)
        row_idx, cell_idx = broadcast_graph().assign(
            matrix, settings.replicas, settings.border
        )
        yield [
            *batch.columns,
            pa.ListArray.from_arrays(counts_to_offsets(np.bincount(row_idx)), cell_idx),
        ]

    # Salt by row rather than by id, so that even duplicate rows are spread evenly across shards.
    assigned = map_batches(
        valid_vectors,
        assign_cells,
        f"ids array<bigint>, vector {vector_type}, cells array<int>",
    )
    assigned = materialize(
        assigned.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )
    cell_sizes, primary_sizes = _compute_cell_sizes(assigned, len(graph.centroids))
    shard_size = max(settings.shard_values // dimensions, 1)
    directory = CellDirectory(
        graph, counts_to_offsets(cell_sizes), primary_sizes, shard_size
    )
    broadcast_directory = broadcast_value(vectors.sparkSession, directory)
    posting_schema, list_schema = (
        _ROUTED_SCHEMA_TEMPLATE.format(column, vector_type)
        for column in ("limits", "centroid")
    )
    routed_postings = map_batches(
        assigned,
        lambda batch: [broadcast_directory().deal_postings(batch)],
        posting_schema,
    )
    build_lists = partial(_build_posting_lists, list_size=settings.list_size)
    posting_lists = map_groups(
        routed_postings, "shard", directory.shards, build_lists, list_schema
    )
    return VectorIndex(materialize(posting_lists), directory, settings)


@dataclass(frozen=True)
class CellDirectory:
    """Cell metadata broadcast to every task: centroids, offsets and primary id counts."""

    graph: CentroidGraph
    offsets: np.ndarray
    own_sizes: np.ndarray
    shard_size: int

    @property
    def dimensions(self) -> int:
        """Dimensionality of the indexed vectors."""
        return self.graph.centroids.shape[1]

    @property
    def shards(self) -> int:
        """Number of shards needed to hold the postings."""
        return math.ceil(self.offsets[-1] / self.shard_size)

    def select(
        self, queries: np.ndarray, probe_settings: ProbeSettings, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query-cell pairs to probe, each with a distance limit for its posting lists.

        Enough of the nearest cells are scanned in full to produce ``k`` results.
        """
        cells, distances = self.graph.search(queries, probe_settings.probes)
        while (
            cells.shape[1] < len(self.own_sizes)
            and self.own_sizes[cells].sum(axis=1).min() <= k
        ):
            cells, distances = self.graph.search(queries, 2 * cells.shape[1])
        is_required = (
            np.cumsum(self.own_sizes[cells], axis=1) - self.own_sizes[cells] <= k
        )
        min_distance = np.maximum(distances[:, :1], np.finfo(float).tiny)
        is_near = (distances <= probe_settings.ratio * min_distance) & (
            np.arange(cells.shape[1]) < probe_settings.probes
        )
        selected = np.nonzero(is_required | is_near)
        limits = np.where(is_required, np.inf, probe_settings.list_ratio * min_distance)
        return selected[0], cells[selected], limits[selected]

    def deal_postings(self, batch: pa.RecordBatch) -> list:
        """Route each posting to one of its cell's shards, using the ``lot`` column as a salt."""
        row_idx, _ = places(batch["cells"].value_lengths().to_numpy())
        cells = batch["cells"].flatten().to_numpy()
        slots = (
            self.offsets[cells]
            + batch["lot"].to_numpy()[row_idx] % np.diff(self.offsets)[cells]
        )
        return _route_to_shards(
            batch, row_idx, slots // self.shard_size, cells, np.zeros(len(row_idx))
        )

    def deal_queries(
        self, batch: pa.RecordBatch, probe_settings: ProbeSettings, k: int
    ) -> list:
        """Route each query to every shard of the cells it probes."""
        row_idx, cells, limits = self.select(
            to_matrix(batch["vector"], self.dimensions), probe_settings, k
        )
        first_shard = self.offsets[cells] // self.shard_size
        probe_idx, shard_offset = places(
            (self.offsets[cells + 1] - 1) // self.shard_size - first_shard + 1
        )
        return _route_to_shards(
            batch,
            row_idx[probe_idx],
            first_shard[probe_idx] + shard_offset,
            cells[probe_idx],
            limits[probe_idx],
        )


@dataclass(frozen=True)
class VectorIndex:
    """A checkpointed DataFrame with one row per posting list, and its cell directory."""

    lists: DataFrame
    directory: CellDirectory
    settings: IndexSettings

    def search(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        probe_settings: ProbeSettings | None = None,
    ) -> DataFrame:
        """Search the index as in ``nearest_neighbours``, tuning ``probe_settings`` if omitted."""
        probe_settings = probe_settings or self.tune(queries, k)[0]
        broadcast_directory = broadcast_value(queries.sparkSession, self.directory)
        valid_queries = self._asked(queries)

        def route_queries(batch):
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                yield broadcast_directory().deal_queries(
                    batch.slice(start, _QUERY_BATCH_SIZE), probe_settings, k
                )

        routed_queries = map_batches(
            valid_queries,
            route_queries,
            _ROUTED_SCHEMA_TEMPLATE.format(
                "limits", dict(valid_queries.dtypes)["vector"]
            ),
        )
        lists_and_queries = union_all([self.lists, routed_queries]).withColumn(
            "asks", F.isnotnull("limits")
        )
        scan = partial(_scan_shard, k=k)
        return _rank_top_k(
            map_groups(
                lists_and_queries,
                "shard",
                self.directory.shards,
                scan,
                _SEARCH_RESULT_SCHEMA,
                "asks",
            ),
            k,
        )

    def tune(
        self, queries: DataFrame, k: int = NUM_NEIGHBOURS
    ) -> tuple[ProbeSettings, float]:
        """Return probe settings that meet the target, and their recall against brute force."""
        valid_queries = self._asked(queries)
        centroids = self.directory.graph.centroids
        sample = _sample_by_hash(
            valid_queries, valid_queries.count(), self.settings.tuning_queries
        )
        locations = self._homes_of_neighbours(sample, k) if len(sample) else []
        if not len(locations):
            return ProbeSettings(len(centroids), math.inf), 1.0

        vectors = to_matrix(sample["vector"], self.directory.dimensions)
        row_by_query_id = {
            query_id: row_idx
            for row_idx, query_id in enumerate(sample["ids"].flatten().to_pylist())
        }
        query_idx = np.array(
            [
                row_by_query_id[query_id]
                for query_id in locations["query_id"].to_pylist()
            ]
        )
        cell_idx = locations["cell"].to_numpy()
        neighbour_starts = np.flatnonzero(
            run_start_mask(query_idx, locations["vec_id"].to_numpy())
        )
        cell_distances = np.array(
            [np.linalg.norm(centroids - vector, axis=1) for vector in vectors]
        )
        list_centroids = to_matrix(
            locations["centroid"].combine_chunks(), self.directory.dimensions
        )
        list_distances = np.linalg.norm(list_centroids - vectors[query_idx], axis=1)
        min_distance = np.maximum(cell_distances.min(axis=1), 1e-30)[query_idx]
        ranks = cell_distances.argsort(axis=1).argsort(axis=1)[query_idx, cell_idx] + 1
        required_thresholds = [
            ranks,
            cell_distances[query_idx, cell_idx] / min_distance,
            list_distances / min_distance,
        ]
        required_thresholds = np.minimum.reduceat(
            required_thresholds, neighbour_starts, axis=1
        )

        # Probing a cell is cheap, so most of the recall loss budget goes to pruning posting lists.
        loss_budgets = (1 - self.settings.target_recall) * np.array([0.1, 0.05, 0.85])
        for budget_fraction in (1, 0.8, 0.6, 0.4, 0.2, 0):
            probes, ratio, list_ratio = (
                np.quantile(thresholds, 1 - budget_fraction * budget, method="higher")
                * (1 + 1e-9)
                for thresholds, budget in zip(
                    required_thresholds, loss_budgets, strict=True
                )
            )
            probe_settings = ProbeSettings(int(probes), max(ratio, 1.01), list_ratio)
            limits = np.full(cell_distances.shape, -1.0)
            row_idx, selected_cells, selected_limits = self.directory.select(
                vectors, probe_settings, k
            )
            limits[row_idx, selected_cells] = selected_limits
            recall = np.logical_or.reduceat(
                list_distances <= limits[query_idx, cell_idx], neighbour_starts
            ).mean()
            if recall >= self.settings.target_recall:
                return probe_settings, float(recall)
        return ProbeSettings(len(centroids), math.inf), 1.0

    def _asked(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("vector") == self.directory.dimensions
        )

    def _homes_of_neighbours(self, sample: pa.RecordBatch, k: int) -> pa.Table:
        """Return the cells and posting list centroids of the sample's exact neighbours."""
        broadcast_sample = broadcast_value(self.lists.sparkSession, sample)

        def search_brute_force(posting_lists):
            yield [*PostingListShard(posting_lists).answer(broadcast_sample(), k)]

        exact_neighbours = _rank_top_k(
            map_batches(self.lists, search_brute_force, _SEARCH_RESULT_SCHEMA), k
        )
        postings = self.lists.selectExpr(
            "explode(ids) AS vec_id", "cells[0] AS cell", "centroid"
        )
        grouped_postings = postings.join(
            F.broadcast(exact_neighbours), "vec_id"
        ).groupBy("query_id", "vec_id", "cell")
        locations = grouped_postings.agg(F.min("centroid").alias("centroid")).toArrow()
        return locations.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a valid id and vector, preserving single precision to halve shuffle size."""
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    valid_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    ).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return valid_vectors.selectExpr("array(vec_id) AS ids", "vector")


def _compute_cell_sizes(assigned: DataFrame, num_cells: int) -> np.ndarray:
    """Count postings and primary ids per cell. Each id has exactly one primary cell."""
    postings = assigned.selectExpr("0 AS kind", "explode(cells) AS cell")
    primary_cells = assigned.groupBy(F.expr("ids[0]")).agg(
        F.expr("min(cells[0]) AS cell")
    )
    cell_counts = (
        postings.union(primary_cells.selectExpr("1", "cell"))
        .groupBy("kind", "cell")
        .count()
    )
    sizes = np.zeros((2, num_cells), np.int64)
    for kind, cell_idx, size in cell_counts.collect():
        sizes[kind, cell_idx] = size
    return sizes


def _sample_by_hash(df: DataFrame, num_rows: int, limit: int) -> pa.RecordBatch:
    """Sample up to ``limit`` distinct rows out of ``num_rows``, taking the smallest hashes."""
    row_hash = F.xxhash64("ids", "vector")
    # Prefilter to a few times the limit to keep the sort small. Fall back to all rows if
    # duplicates leave the filtered result empty.
    for candidates in (
        df.filter(row_hash / 2.0**64 + 0.5 < (2 * limit + 20) / max(num_rows, 1)),
        df,
    ):
        sample = (
            candidates.withColumn("lot", row_hash)
            .dropDuplicates(["lot"])
            .orderBy("lot")
            .limit(limit)
        )
        table = sample.toArrow().sort_by("lot")
        if len(table):
            break
    return pa.record_batch({name: table[name].combine_chunks() for name in df.columns})


def _route_to_shards(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    shard: np.ndarray,
    *extra_columns: np.ndarray,
) -> list:
    """Return one copy of each vector per target shard, with its cells and limits in that shard."""
    order = np.lexsort((shard, row_idx))
    starts = np.flatnonzero(run_start_mask(row_idx[order], shard[order]))
    list_columns = [
        pa.ListArray.from_arrays(np.append(starts, len(row_idx)), column[order])
        for column in extra_columns
    ]
    copies = batch.select(["ids", "vector"]).take(row_idx[order[starts]])
    return [shard[order[starts]], *list_columns, *copies.columns]


def _build_posting_lists(
    shard: int, batches: Iterator[pa.RecordBatch], list_size: int
) -> Iterator[list]:
    postings = pa.concat_batches(list(batches))
    row_idx, _ = places(postings["cells"].value_lengths().to_numpy())
    cells = postings["cells"].flatten().to_numpy()
    order = np.lexsort((postings["ids"].flatten().to_numpy()[row_idx], cells))
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(cells[order])), len(order)]
    ):
        list_columns = divide(postings.take(row_idx[order[start:end]]), list_size)
        yield [
            [shard] * len(list_columns[0]),
            [[cells[order[start]]]] * len(list_columns[0]),
            *list_columns,
        ]


def _scan_shard(_: int, batches: Iterator[pa.RecordBatch], k: int) -> Iterator[list]:
    """Load a shard's posting lists, which arrive first, then run the queries that follow."""
    list_batches, shard = [], None
    for batch in batches:
        first_query = batch["asks"].false_count
        if first_query:
            list_batches.append(batch[:first_query])
        for start in range(
            first_query, len(batch) if list_batches else 0, _QUERY_BATCH_SIZE
        ):
            shard = shard or PostingListShard(pa.concat_batches(list_batches))
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            yield [*shard.answer(queries, k, shard.lists_read(queries))]


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
