import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycart.llm import queries
from tallycart.llm.multi_index import Codebooks
from tallycart.llm.neighbours import build_vector_index, nearest_neighbours
from tallycart.runtime import literal_frame
from tests.helpers import collect_sorted
from tests.llm.corpora import read_rows


def make_vectors_df(spark, rows):
    return literal_frame(spark, rows, "vec_id long, embedding array<double>")


def validate_and_compute_recall(neighbours_df, rows, query_ids, k):
    """Validate ranks, ordering and scores, then return recall@k against a brute-force search."""
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    neighbours_by_query = defaultdict(list)
    for row in neighbours_df.orderBy("query_id", "rank").collect():
        neighbours_by_query[row.query_id].append(row)
    assert set(neighbours_by_query) == set(query_ids)
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = dict(
            zip(
                ids.tolist(),
                (matrix * matrix[ids == query_id]).cumsum(axis=1)[:, -1],
                strict=True,
            )
        )
        exact_ranking = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert [row.score for row in neighbours] == [
            scores[row.vec_id] for row in neighbours
        ]
        assert [row.vec_id for row in neighbours] == sorted(
            {row.vec_id for row in neighbours}, key=exact_ranking.index
        )
        hits += len({row.vec_id for row in neighbours} & set(exact_ranking[:k]))
    return hits / k / len(neighbours_by_query)


def test_recall_against_brute_force(spark, data_dir):
    rows = read_rows(data_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, data_dir), rows, query_ids, 20
        )
        >= 0.9
    )


@pytest.mark.parametrize("scatter", [0, 1e-6])
def test_splits_skewed_cell_across_blocks_and_breaks_ties_by_lowest_id(spark, scatter):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 9)) * rng.uniform(0.2, 3, size=(3000, 1))
    matrix[::3] = 4.1 + scatter * matrix[::3]
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vectors_df(spark, rows)
    index = build_vector_index(vectors, block_rows=100)
    assert (
        index.layout(5).entries.groupBy("block").count().agg(F.max("count")).first()[0]
        <= 300
    )
    neighbours_df = nearest_neighbours(
        index, vectors.filter("vec_id % 10 = 0"), 5, calibration_queries=100
    )
    assert (
        validate_and_compute_recall(neighbours_df, rows, range(0, 3000, 10), 5) >= 0.9
    )


def test_excess_duplicates_are_indexed_and_queryable_but_not_reranked(spark):
    matrix = np.random.default_rng(3).normal(size=(600, 4))
    matrix[::2] = 3.0
    rows = list(enumerate(matrix.tolist()))
    vectors = make_vectors_df(spark, rows)
    index = build_vector_index(vectors)
    assert (index.entries.count(), index.layout(5).entries.count()) == (600, 300 + 6)
    neighbours_df = nearest_neighbours(
        index, vectors, 5, recall=1, calibration_queries=600
    )
    assert validate_and_compute_recall(neighbours_df, rows, range(600), 5) == 1


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_vectors_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    vectors = vectors.withColumns({"vector": F.lit(1), "cell": F.lit(1)})
    assert collect_sorted(
        nearest_neighbours(build_vector_index(vectors), vectors, 20)
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 3, 3.0),
        (2, 2, 1, 2.0),
        (3, 1, 2, 3.0),
        (3, 2, 1, -1.0),
    ]


@pytest.mark.parametrize(
    ("rows", "answers"),
    [([], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0]), (2, [-3.0])], 2)],
)
def test_empty_and_small_inputs(spark, rows, answers):
    vectors = make_vectors_df(spark, rows)
    assert (
        nearest_neighbours(build_vector_index(vectors), vectors, 3).count() == answers
    )


def test_traverses_each_cell_once_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    distances = -np.add.outer(codebooks.front @ query[:3], codebooks.back @ query[3:])
    assert list(codebooks.traverse(query)) == np.argsort(distances.ravel()).tolist()
