import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from dwellmark.llm.queries import embedding_codes
from dwellmark.llm.slicing import SlicedCodebook
from dwellmark.llm.vector_codes import encode_vectors, fit_codebooks
from tests.llm.support import make_df, read_sample_rows
from tests.support import row_counts, rows


def make_embeddings_df(spark, records):
    return make_df(
        spark,
        records,
        {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float32()),
            "label": pa.int32(),
        },
    )


def pairwise_squared_distances(points, centroids):
    return np.square(points[:, None] - centroids).sum(axis=2)


def reference_codes(records):
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector], label)
        for vec_id, vector, label in records
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: row[:2])
    codes, errors, codebook_values = [""] * len(valid_rows), 0, []
    for points in np.hsplit(np.array([vector for _, vector, _ in valid_rows]), 4):
        centroids = points[:256].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for index in set(assignments):
                centroids[index] = (
                    points[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        distances = pairwise_squared_distances(points, centroids)
        codes = [
            f"{code}{index:02x}" for code, index in zip(codes, distances.argmin(axis=1))
        ]
        errors, codebook_values = (
            errors + distances.min(axis=1),
            codebook_values + centroids.ravel().tolist(),
        )
    error_by_label = Counter()
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    return Counter(
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(valid_rows, codes, errors)
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 256),
    st.integers(1, 6),
    st.sampled_from([1, 3, 500, 10**8]),
    st.integers(0, 999),
)
def test_nearest_centroids_match_brute_force_including_ties(
    n_centroids, n_dims, spread, seed
):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-spread, spread, (n_centroids, n_dims))
    points = rng.integers(-3 * spread, 3 * spread, (50, n_dims))
    indexes, distances = SlicedCodebook(centroids).nearest(points)
    assert (
        indexes.tolist()
        == pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert (
        distances.tolist()
        == pairwise_squared_distances(points, centroids).min(axis=1).tolist()
    )


def test_candidates_match_centroids_inside_hypercube():
    rng = np.random.default_rng(1)
    centroids = rng.integers(0, 9, (130, 3))
    points = rng.integers(-2, 11, (200, 3))
    radii = rng.integers(0, 5, 200)
    masks = SlicedCodebook(centroids).candidates(points, radii)
    in_cube = np.abs(points[:, None] - centroids).max(axis=2) <= radii[:, None]
    assert np.array_equal(
        np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, :130], in_cube
    )


def test_query_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    vectors = (np.random.default_rng(2).integers(-5, 5, (900, 8)) / 2048).tolist()
    records = [
        (7 * n - 50, vectors[n if n % 3 else 0], [None, 1, 2, 2][n % 4])
        for n in range(900)
    ]
    invalid_vectors = [
        None,
        [None] * 8,
        *([0.5] * 7 + [last] for last in (None, math.nan, math.inf, -math.inf)),
    ]
    records += [
        records[1],
        records[500],
        (9000, [0.0] * 8, 5),
        *((-99, vector, 1) for vector in invalid_vectors),
    ]
    make_embeddings_df(spark, records).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert row_counts(embedding_codes(spark, str(tmp_path))) == reference_codes(records)


def test_query_matches_brute_force_on_sample_data(spark, small_data):
    records = read_sample_rows(small_data, "embeddings", "vec_id", "embedding", "label")
    assert row_counts(embedding_codes(spark, small_data)) == reference_codes(records)


def test_small_input_with_mixed_dimensions_round_trips_losslessly(spark):
    vectors = {None: [0.5, -1.0, 2.0, 0.25, 3.0], 1: [], 2: [-0.125]}
    input_df = make_embeddings_df(
        spark, [(*item, None) for item in vectors.items()]
    ).selectExpr("*", "'x' AS code", "1 AS error")
    codebooks = fit_codebooks(input_df)
    encoded_df = encode_vectors(input_df, codebooks)
    assert set(encoded_df.columns) == set(input_df.columns) - {"embedding"}
    decoded = {
        row.vec_id: (codebooks.decode(row.code).tolist(), row.error)
        for row in encoded_df.collect()
    }
    assert decoded == {
        vec_id: (vector + [0] * (8 - len(vector)), 0)
        for vec_id, vector in vectors.items()
    }


@pytest.mark.parametrize("records", [[], [(1, None, 1)]])
def test_table_without_vectors_returns_no_rows(spark, tmp_path, records):
    make_embeddings_df(spark, records).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows(embedding_codes(spark, str(tmp_path))) == []


def test_raises_when_quantization_error_overflows_int64(spark):
    codebooks = fit_codebooks(make_embeddings_df(spark, [(1, [1.0] * 4, 1)]), rounds=0)
    with pytest.raises(PythonException, match="smaller scale"):
        encode_vectors(
            make_embeddings_df(spark, [(2, [-1e30] * 4, 1)]), codebooks
        ).collect()
