"""Test top-k search and near-duplicate embedding detection against brute-force results."""

import math

import numpy as np
import pytest

from tablecast.llm.cosine_dedup import dedup, near_duplicate_vectors
from tablecast.llm.cosine_dedup.tiles import TileComparer
from tablecast.llm.knn import join, top_k_join, voronoi
from tablecast.llm.vectors import normalize_rows
from tests.helpers import make_df
from tests.llm.corpus import brute_force_groups, spy_on_row_counts

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 0.0],
    [1.0, -math.inf],
]


def make_clustered_vectors(seed, count, width, num_clusters, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(num_clusters, width))
    return centres[rng.integers(num_clusters, size=count)] + spread * rng.normal(
        size=(count, width)
    )


def brute_force_top_k(queries, data, k, skip_own_id):
    results = []
    for query_id, query in sorted(queries.items()):
        candidates = [
            item for item in data.items() if item[0] != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize("scale", [2, 200], ids=["many ties", "tight clusters"])
@pytest.mark.parametrize("block_bytes", [2_000, 2**25])
def test_top_k_matches_brute_force(spark, scale, block_bytes):
    vectors = (
        np.floor(scale * make_clustered_vectors(6, 900, 6, 12, 0.05))
        .astype(int)
        .tolist()
    )
    data = dict(enumerate([[0] * 6, *vectors, *[vectors[0]] * 300, [], [5]]))
    queries = {key: vector for key, vector in data.items() if key % 5 == 0}
    schema = "vec_id long, embedding array<long>"
    input_dfs = [make_df(spark, schema, *side.items()) for side in (queries, data)]
    result_df = top_k_join(
        *input_dfs, k=7, skip_own_id=True, tile_rows=40, block_bytes=block_bytes
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, data, 7, True
    )


def test_clustered_vectors_are_shuffled_only_to_nearby_groups(spark, monkeypatch):
    shuffled_counts = spy_on_row_counts(monkeypatch, join, "needed_by_groups")
    vectors = np.floor(
        100 * normalize_rows(make_clustered_vectors(8, 2_000, 16, 5, 0.03))
    ).astype(int)
    data = dict(enumerate(vectors.tolist()))
    queries = {key: vector for key, vector in data.items() if key % 20 == 0}
    schema = "vec_id long, embedding array<long>"
    input_dfs = [make_df(spark, schema, *side.items()) for side in (queries, data)]
    # A block holds ten queries, so without pruning each row would be copied to about ten groups.
    result_df = top_k_join(*input_dfs, k=3, block_bytes=1_200)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        queries, data, 3, False
    )
    assert sum(shuffled_counts) < 4 * len(data)


@pytest.mark.parametrize("end", [-128, 128, -32_769])
def test_top_k_handles_values_at_integer_type_boundaries(spark, end):
    data = {1: [end, 127], 2: [end, end], 3: [127, -1], 4: []}
    df = make_df(spark, "vec_id long, embedding array<long>", *data.items())
    result_df = top_k_join(df, df, k=2)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        data, data, 2, False
    )


def test_distant_voronoi_cells_are_pruned():
    pivots = np.eye(3)
    nearest_to_pivots = np.repeat([0, 1, 2], 2), np.full(6, 0.1)
    bounds = voronoi.compute_pruning_bounds(
        pivots, np.array([0.1, 0.1, np.nan]), nearest_to_pivots, k=2
    )
    assert (bounds <= 0.1).tolist() == [
        [True, False, False],
        [False, True, False],
        [False] * 3,
    ]


def test_top_k_handles_invalid_rows_and_fewer_rows_than_k(spark):
    valid_vectors = {1: [0.5, 2.0], 2: [-1.0, 0.25], 3: [0.5, 2.0]}
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [9.0, 9.0]),
        *enumerate(INVALID_VECTORS, 10),
    ]
    df = make_df(spark, "vec_id long, embedding array<float>", *rows).selectExpr(
        "*", "1 AS cell"
    )
    result_df = top_k_join(df, df, k=20)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        valid_vectors, valid_vectors, 20, False
    )
    assert top_k_join(df, df.limit(0), k=3).collect() == []
    assert top_k_join(df.limit(0), df, k=3).columns == result_df.columns


def test_integer_scores_are_exact_beyond_double_precision(spark):
    data = {1: [2**31, 1], 2: [2**31, 2], 3: [2**31, 3]}
    df = make_df(spark, "vec_id long, embedding array<long>", *data.items())
    result_df = top_k_join(df, df, k=1, skip_own_id=True)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        data, data, 1, True
    )


@pytest.mark.parametrize("block_bytes", [15_000, 2**24])
def test_near_duplicate_vectors_match_brute_force(spark, block_bytes):
    rng = np.random.default_rng(7)
    near_threshold = make_clustered_vectors(7, 400, 70, 8, 0.15) * rng.uniform(
        0.01, 100, (400, 1)
    )
    arc = [
        [math.cos(step / 6), math.sin(step / 6)] + [0] * 68
        for step in rng.permutation(30)
    ]
    vectors = np.vstack([near_threshold, arc, near_threshold[[0] * 50]]).astype(
        np.float32
    )
    items = {
        n: (n % 2 * (n < 400), vector.astype(float)) for n, vector in enumerate(vectors)
    }

    def is_near_duplicate(a, b):
        return (
            a[0] == b[0]
            and a[1] @ b[1] / math.sqrt(a[1] @ a[1] * (b[1] @ b[1])) >= 0.98
        )

    rows = [(key, vector.tolist(), label) for key, (label, vector) in items.items()]
    df = make_df(spark, "vec_id long, embedding array<float>, label int", *rows)
    size_options = {"tile_rows": 37, "block_bytes": block_bytes}
    actual = near_duplicate_vectors(df, label_col="label", **size_options).collect()
    groups = brute_force_groups(items, is_near_duplicate)
    expected = [
        (key, degree, group_id, key == group_id)
        for key, (degree, group_id) in groups.items()
    ]
    assert sorted(map(tuple, actual)) == expected


def test_vectors_are_shuffled_per_block_not_per_tile(spark, monkeypatch):
    shuffled_counts = spy_on_row_counts(monkeypatch, dedup, "meetings")
    vectors = np.random.default_rng(9).normal(size=(1_000, 64)).tolist()
    df = make_df(spark, "vec_id long, embedding array<double>", *enumerate(vectors))
    assert near_duplicate_vectors(df, tile_rows=50).filter("kept").count() == len(
        vectors
    )
    assert shuffled_counts == [len(vectors)]


def test_tile_pairs_separated_only_on_later_axes_are_pruned():
    points = np.repeat(np.array([[0, 1, 0], [0, -1, 0]], np.float32), 10, axis=0)
    pairs = TileComparer(np.eye(3), 0.98, 10).tile_pairs(
        points, np.zeros(len(points), bool)
    )
    assert [left is right for left, right in pairs] == [True, True]


def test_invalid_vectors_have_no_near_duplicates(spark):
    singletons = [
        (n, vector, "a")
        for n, vector in enumerate([*INVALID_VECTORS, [0.0, -0.0], []] * 2, 10)
    ]
    singletons += [(5, [1.0, 1.0], None), (6, [1.0, 1.0], None), (7, [1.0, 1.0], "b")]
    duplicates = [
        (1, [1.0, 1.0], "a"),
        (2, [1e300, 1e300, 0.0], "a"),
        *[(3, [1e-300] * 2, "a")] * 2,
    ]
    schema = "vec_id long, embedding array<double>, label string"
    df = make_df(spark, schema, *singletons, *duplicates, (None, [1.0, 1.0], "a"))
    actual = near_duplicate_vectors(
        df.selectExpr("*", "0 AS id"), label_col="label"
    ).collect()
    expected = [(key, 0, key, True) for key, *_ in [*singletons, [None]]]
    expected += [(key, 2, 1, key == 1) for key, *_ in duplicates]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert near_duplicate_vectors(df.limit(0)).collect() == []
