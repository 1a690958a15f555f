"""Pruned top-k inner product search, checked against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from pitchcast.errors import UnusableDataError
from pitchcast.llm import top_k
from pitchcast.llm.queries import nearest_embeddings
from pitchcast.llm.queries_sql import NEAREST_EMBEDDINGS
from pitchcast.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import append_table_file, assert_matches_sql, read_sample_rows


def make_vectors_df(spark, rows, element_type="long"):
    df = create_local_df(spark, rows, f"vec_id long, vector array<{element_type}>")
    return with_conflicting_columns(df, ["norm", "bucket", "floor", "score"])


def brute_force_top_k(queries, items, k):
    return [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in sorted(queries)
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, item)), vec_id)
                for vec_id, item in items
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def test_bucketed_block_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 4)) * [9, 4, 2, 1] * rng.lognormal(size=(1500, 1))
    items = list(enumerate(vectors.round().astype(int).tolist()))
    items += [(2000 + i, [400, 0, 0, 0]) for i in range(700)]
    items += [
        (3000, [0, 0, 0, 0]),
        (3050, []),
        (3100, [-900]),
        (3101, [-901]),
        (3101, [-901]),
    ]
    queries = [item for item in items if item[0] % 50 == 0]
    invalid_rows = [(None, [999] * 4), (4000, None), (4050, [999, None, 1, 1])]
    result_df = top_k.top_inner_products(
        make_vectors_df(spark, queries + queries[:2] + invalid_rows),
        make_vectors_df(spark, items + invalid_rows),
        k=3,
        block_values=160,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(queries, items, 3)


def test_handles_doubles_fewer_than_k_items_and_empty_tables(spark):
    valid_rows = [(1, [0.5, 1.0]), (2, [-2.0, 0.25])]
    df = make_vectors_df(
        spark, [*valid_rows, (3, [math.nan, 1.0]), (4, [math.inf, 1.0])], "double"
    )
    result_df = top_k.top_inner_products(df, df, 5)
    assert sorted(result_df.collect()) == [(1, 1, 2, -0.75), (2, 1, 1, -0.75)]
    for inputs in ((df.limit(0), df), (df, df.limit(0))):
        empty_df = top_k.top_inner_products(*inputs, 5)
        assert empty_df.dtypes == result_df.dtypes and empty_df.isEmpty()


def test_raises_when_scores_could_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(UnusableDataError, match="64-bit"):
        top_k.top_inner_products(df, df, 1)


def test_bounds_prune_most_exact_inner_products(monkeypatch):
    matrix = np.random.default_rng(2).normal(size=(20_000, 16)) * 0.7 ** np.arange(16)
    norms = np.linalg.norm(matrix, axis=1)
    items = pa.table(
        {"vec_id": np.arange(len(matrix)), "vector": list(matrix), "norm": norms}
    )
    product_counts = []
    original_products = top_k._products

    def count_products(left, rows, *right):
        product_counts.append(len(rows))
        return original_products(left, rows, *right)

    monkeypatch.setattr(top_k, "_products", count_products)
    lower_bounds = top_k._TopKSearch(5, np.eye(16), 4).floors(items[:50], items)
    scores = matrix[:50] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert lower_bounds == pytest.approx(np.sort(scores)[:, -5])
    assert sum(product_counts) < 0.05 * scores.size


def test_nearest_embeddings_matches_reference_sql(spark, tmp_path):
    rows = read_sample_rows("embeddings")
    rows[50]["embedding"], rows[7]["embedding"] = None, rows[8]["embedding"]
    for i, component in {100: math.nan, 3: math.inf, 4: None, 5: -math.inf}.items():
        rows[i]["embedding"][0] = component
    append_table_file(tmp_path, "embeddings", rows)
    assert_matches_sql(
        nearest_embeddings(spark, str(tmp_path)), str(tmp_path), NEAREST_EMBEDDINGS
    )
