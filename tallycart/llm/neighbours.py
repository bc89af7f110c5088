"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to a cell, and cells are packed into blocks of similar size; an oversized cell is split
across several blocks. A query traverses cells in order of distance until it reaches its candidate budget. It is then
routed to the blocks that hold those cells, where the candidates are reranked exactly. The budget is calibrated
against a brute-force search on a sample of the queries.

Ties go to the smaller id, so only the first few copies of a duplicated vector can appear in any result. The rest
are pruned before the search, so even a vector that makes up a third of the table costs no more than a rare one.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallycart.llm.documents import bounded_sample, with_batch_columns
from tallycart.llm.multi_index import Codebooks
from tallycart.runtime import literal_frame, materialize, ship_library

log = logging.getLogger(__name__)

# Limit per vector half. Bounds the codebooks and the cell table, the only parts of the index that are broadcast.
MAX_CENTROIDS = 1024

_ENTRIES_PER_CELL = 24
_SAMPLE_BYTES = 64 << 20
_QUERIES_PER_TASK = 16_384
_QUERIES_PER_BATCH = 256
_TRAVERSALS_PER_TASK = 25
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


@dataclass(frozen=True)
class CellDirectory:
    """The codebooks and, for each cell, its size and the range of blocks that hold it."""

    codebooks: Codebooks
    sizes: list[int]
    blocks: list[range]

    def visit(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell in traversal order, with the total number of entries in the cells before it."""
        entries_seen = 0
        for cell in self.codebooks.traverse(query):
            if self.sizes[cell]:
                yield cell, entries_seen
                entries_seen += self.sizes[cell]

    def budgets_to_reach(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return the minimum budget the query needs to probe each of the given non-empty cells."""
        targets = set(cells)
        offsets = dict(
            islice(
                (
                    (cell, offset)
                    for cell, offset in self.visit(query)
                    if cell in targets
                ),
                len(targets),
            )
        )
        return [offsets[cell] + 1 for cell in cells]


@dataclass(frozen=True)
class IndexLayout:
    """The ``entries`` that a search reranks (``vec_id``, ``vector``, ``cell``, ``block``) and their cell directory."""

    entries: DataFrame
    directory: Broadcast[CellDirectory]


@dataclass(frozen=True)
class VectorIndex:
    """All valid rows as ``entries`` (``vec_id``, ``vector``, ``cell``), and the codebooks that assigned their cells."""

    entries: DataFrame
    codebooks: Codebooks
    dimensions: int
    block_rows: int

    def layout(self, k: int) -> IndexLayout:
        """Pack all entries that can be in any query's top ``k`` into blocks.

        Duplicate vectors are limited to the ``k`` + 1 smallest ids, since one may be the query's own. Spark applies
        that limit in each task before the shuffle, so a large group of duplicates is never sent to one partition.
        """
        duplicate_rank = F.row_number().over(
            Window.partitionBy("vector").orderBy("vec_id")
        )
        candidates = materialize(
            self.entries.withColumn("copy", duplicate_rank)
            .where(F.col("copy") <= k + 1)
            .drop("copy")
        )
        counts = candidates.groupBy("cell").count().toArrow()
        sizes = np.bincount(
            counts["cell"], counts["count"], self.codebooks.cell_count
        ).astype(np.int64)
        # A cell is assigned the block where it starts, plus one for each full block of rows beyond the first.
        first_blocks = (sizes.cumsum() - sizes) // self.block_rows
        block_counts = np.maximum(sizes // self.block_rows, 1)
        directory = CellDirectory(
            self.codebooks,
            sizes.tolist(),
            list(map(range, first_blocks, first_blocks + block_counts)),
        )

        spark = self.entries.sparkSession
        block_ranges = literal_frame(
            spark,
            zip(count(), first_blocks, block_counts),
            "cell int, first long, span long",
        )
        block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), "span")).alias("block")
        packed_entries = candidates.join(F.broadcast(block_ranges), "cell").select(
            "vec_id", "vector", "cell", block
        )
        return IndexLayout(packed_entries, spark.sparkContext.broadcast(directory))


def build_vector_index(
    vectors: DataFrame, sample_rows: int = 50_000, block_rows: int = 4096
) -> VectorIndex:
    """Index every valid ``embedding`` by ``vec_id``. The codebooks are fitted on at most ``sample_rows`` rows.

    A row is dropped if its id is null, or its vector is null, all zeros, not of the most common length, or contains
    a null or non-finite component. Identical rows are deduplicated. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    valid_vectors = materialize(
        valid_vectors.where(F.size("vector") == dimensions).distinct()
    )
    sample = bounded_sample(
        valid_vectors.select("vector"),
        F.lit(8 * dimensions),
        sample_rows,
        _SAMPLE_BYTES,
    )["vector"]
    num_centroids = min(
        MAX_CENTROIDS, math.isqrt(valid_vectors.count() // _ENTRIES_PER_CELL) + 1
    )
    codebooks = Codebooks.train(
        _to_matrix(sample) if len(sample) else np.zeros((1, dimensions)), num_centroids
    )
    entries = with_batch_columns(
        valid_vectors,
        "cell int",
        lambda batch: [codebooks.cells(_to_matrix(batch))],
        "vector",
    )
    return VectorIndex(materialize(entries), codebooks, dimensions, block_rows)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    calibration_queries: int = 200,
) -> DataFrame:
    """Return the approximate top ``k`` for each valid query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product of the original vectors, and ties go to the smaller id. Entries with the query's
    own id are excluded. Queries are deduplicated by id, keeping the smallest vector. The candidate budget is the
    smallest that achieves ``recall`` on a sample of ``calibration_queries`` queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError(
            "A search needs at least one neighbour, and a recall above 0 and at most 1."
        )
    spark = queries.sparkSession
    ship_library(spark)
    valid_queries = _filter_valid_vectors(queries).where(
        F.size("vector") == index.dimensions
    )
    valid_queries = materialize(
        valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    sample = bounded_sample(
        valid_queries, F.lit(8 * index.dimensions), calibration_queries, _SAMPLE_BYTES
    )
    layout = index.layout(k)
    budget = max(k + 1, _calibrate_search_budget(layout, sample, k, recall))
    directory = layout.directory

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERIES_PER_BATCH):
                yield _build_probes(
                    batch.slice(start, _QUERIES_PER_BATCH), directory.value, budget
                )

    # Salt the queries (the "lane" column) and replicate the blocks per salt, so no hot block receives every query.
    num_salts = valid_queries.count() // _QUERIES_PER_TASK + 1
    probes = valid_queries.repartition(
        num_salts * spark.sparkContext.defaultParallelism, "vec_id"
    )
    probes = probes.mapInArrow(
        route_queries, "vec_id long, vector array<double>, block long, cells array<int>"
    )
    probes = probes.withColumn(
        "lane", F.pmod(F.xxhash64("vec_id"), num_salts).cast("int")
    )
    blocks = layout.entries.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    cogrouped = blocks.groupBy("block", "lane").cogroup(probes.groupBy("block", "lane"))
    hits = cogrouped.applyInArrow(
        lambda entries, block_probes: _rerank(entries, block_probes, k),
        from_arrow_schema(_HITS_SCHEMA),
    )
    return _rank_top_k(hits, k).drop("cell")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero_with_id = F.col("vec_id").isNotNull() & F.exists(
        vector, lambda value: value != 0
    )
    return vectors.where(is_finite & is_nonzero_with_id).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score", "cell").where(
        F.col("rank") <= k
    )


def _calibrate_search_budget(
    layout: IndexLayout, sample: pa.Table, k: int, recall: float
) -> int:
    """Return the number of candidates each query must scan to achieve ``recall`` on the sample."""
    if not len(sample):
        return 0
    directory = layout.directory
    vectors_by_id = dict(
        zip(sample["vec_id"].to_pylist(), _to_matrix(sample["vector"]), strict=True)
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in batches:
            yield _select_top_hits(
                sample,
                entries,
                _to_matrix(sample["vector"]) @ _to_matrix(entries["vector"]).T,
                k,
            )

    def compute_budgets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, cells in zip(*batch.to_pydict().values(), strict=True):
                yield pa.record_batch(
                    {
                        "needed": directory.value.budgets_to_reach(
                            vectors_by_id[query_id], cells
                        )
                    }
                )

    ground_truth = _rank_top_k(
        layout.entries.mapInArrow(search_brute_force, from_arrow_schema(_HITS_SCHEMA)),
        k,
    )
    true_cells = ground_truth.groupBy("query_id").agg(F.collect_list("cell"))
    budgets_df = true_cells.repartition(
        math.ceil(len(sample) / _TRAVERSALS_PER_TASK)
    ).mapInArrow(compute_budgets, "needed long")
    required_budgets = np.append(0, budgets_df.toArrow()["needed"].to_numpy())
    budget = int(np.quantile(required_budgets, recall, method="higher"))
    log.info(
        "Meeting %d entries gives the sample a recall of %.3f.",
        budget,
        np.mean(required_budgets <= budget),
    )
    return budget


def _build_probes(
    queries: pa.RecordBatch, directory: CellDirectory, budget: int
) -> pa.RecordBatch:
    """Return one row per query and block, listing the cells to probe in that block."""
    cells_by_probe = defaultdict(list)
    for row, query in enumerate(_to_matrix(queries["vector"])):
        for cell, entries_seen in directory.visit(query):
            if entries_seen >= budget:
                break
            for block in directory.blocks[cell]:
                cells_by_probe[row, block].append(cell)
    rows, blocks = np.array(list(cells_by_probe), np.int64).reshape(-1, 2).T
    cells = pa.array(list(cells_by_probe.values()), pa.list_(pa.int32()))
    return (
        queries.take(rows)
        .append_column("block", pa.array(blocks))
        .append_column("cells", cells)
    )


def _rerank(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries in one block, considering only the cells it probes."""
    if not len(entries) or not len(probes):
        return _HITS_SCHEMA.empty_table()
    entries = entries.sort_by("cell")
    entry_vectors = _to_matrix(entries["vector"])
    cells, starts, sizes = np.unique(
        entries["cell"].to_numpy(), return_index=True, return_counts=True
    )
    hits = []
    for queries in probes.to_batches(_QUERIES_PER_BATCH):
        query_vectors = _to_matrix(queries["vector"])
        probed_cells = queries["cells"].flatten().to_numpy()
        query_rows = queries["cells"].value_parent_indices().to_numpy()
        products = np.full((len(queries), len(entries)), -np.inf)
        for cell, start, end in zip(cells, starts, starts + sizes, strict=True):
            rows = query_rows[probed_cells == cell]
            products[rows, start:end] = query_vectors[rows] @ entry_vectors[start:end].T
        hits.append(_select_top_hits(queries, entries, products, k))
    return pa.Table.from_batches(hits, _HITS_SCHEMA)


def _select_top_hits(queries, entries, products: np.ndarray, k: int) -> pa.RecordBatch:
    """Return the top ``k`` hits for each row of ``products``.

    Rounding error in a matrix product varies by position. Scores above or within tolerance of the k-th best are
    therefore recomputed in component order, so that identical vectors tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    entry_ids = entries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])
    entry_vectors = _to_matrix(entries["vector"])
    products[query_ids[:, None] == entry_ids] = -np.inf
    kth_score = np.partition(products, -min(k, len(entries)), axis=1)[
        :, -min(k, len(entries))
    ]
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(entry_vectors).max()
    rows, columns = np.nonzero(
        (products >= (kth_score - tolerance)[:, None]) & (products > -np.inf)
    )

    scores = np.zeros(len(rows))
    for query_component, entry_component in zip(
        query_vectors.T, entry_vectors.T, strict=True
    ):
        scores += query_component[rows] * entry_component[columns]
    order = np.lexsort((entry_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    hits = [
        query_ids[rows[top_k]],
        entry_ids[columns[top_k]],
        scores[top_k],
        entries["cell"].to_numpy()[columns[top_k]],
    ]
    return pa.record_batch(hits, schema=_HITS_SCHEMA)
