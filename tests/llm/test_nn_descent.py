from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dwellmark.llm import nn_descent, projection_trees
from dwellmark.llm.nn_descent import SearchConfig, find_near_duplicate_vectors
from dwellmark.llm.queries import near_duplicate_embeddings
from dwellmark.runtime import ScratchDir
from tests.llm.support import make_df, connected_components, read_sample_rows
from tests.support import row_counts, rows


def make_embeddings_df(spark, records):
    return make_df(
        spark, records, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    )


def exact_similar_pairs(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        (high, low)
        for high, low in np.argwhere(
            np.tril(normalized @ normalized.T >= 0.9, -1)
        ).tolist()
    }


def reference_clusters(matrix):
    edges = exact_similar_pairs(matrix)
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(range(len(matrix)), edges)
    return Counter(
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    )


def test_nn_descent_finds_all_edges_in_cluster_larger_than_neighbour_lists_and_tiles(
    spark,
):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=32)
    cluster = centre + 0.05 * rng.normal(size=(150, 32))
    matrix = rng.permutation(
        np.vstack([cluster, cluster[[0] * 100], rng.normal(size=(200, 32))])
    )
    config = SearchConfig(
        neighbours=4, seedings=3, tile=16, min_recall=0, family_size=1000
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix)), search=config
    )
    assert row_counts(result.rows) == reference_clusters(matrix)
    assert result.links.count() == 150 * 149 // 2
    assert result.seeded_share < 0.6


def test_large_clusters_have_exact_degrees_without_materializing_edges(spark):
    rng = np.random.default_rng(3)
    centre, other_centre = rng.normal(size=(2, 32))
    tight = centre + 0.05 * rng.normal(size=(400, 32))
    partly_linked = (
        centre + 0.45 * rng.normal(size=32) + 0.1 * rng.normal(size=(150, 32))
    )
    outliers = centre + 0.5 * rng.normal(size=(40, 32))
    loose = other_centre + 0.28 * rng.normal(size=(400, 32))
    parts = [
        tight,
        partly_linked,
        outliers,
        loose,
        tight[:30],
        loose[:30],
        outliers[:5],
        rng.normal(size=(200, 32)),
    ]
    matrix = rng.permutation(np.vstack(parts))
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix)), search=SearchConfig(tile=16)
    )
    assert row_counts(result.rows) == reference_clusters(matrix)
    assert result.families.count() > 800
    assert result.links.count() < len(exact_similar_pairs(matrix)) / 50


def test_audit_measures_recall_and_continues_search_until_min_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(nn_descent, "_AUDIT_BLOCK", 500)
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(400, 48))
    matrix = np.vstack([originals, originals + 0.42 * rng.normal(size=originals.shape)])
    config = SearchConfig(
        neighbours=2, seedings=2, tile=16, min_recall=0.9, audit_every=1
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix)), search=config
    )
    found = set(rows(result.links, "high", "low"))
    expected = exact_similar_pairs(matrix)
    assert found <= expected
    assert 0.9 <= result.recall == pytest.approx(len(found) / len(expected))


def test_finds_rare_pairs_missed_by_audit_sample(spark):
    rng = np.random.default_rng(4)
    singletons = rng.normal(size=(8200, 64))
    # Pairs just above the threshold. Tiny buckets need as many hyperplanes as a much larger table would.
    planes = np.linalg.qr(rng.normal(size=(150, 64, 2)))[0]
    matrix = np.vstack(
        [planes @ [1, 0], planes @ [0.901, np.sqrt(1 - 0.901**2)], singletons]
    )
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix)),
        search=SearchConfig(1, tile=2, audit_every=9999),
    )
    found = set(rows(result.links, "high", "low"))
    assert found <= {(vec_id + 150, vec_id) for vec_id in range(150)}
    assert len(found) >= 0.93 * 150


def test_finds_pairs_in_dense_region(spark):
    rng = np.random.default_rng(5)
    # A shared first coordinate gives any two vectors a cosine similarity near 0.8, which skews them into few buckets.
    planes = np.linalg.qr(rng.normal(size=(1500, 127, 2)))[0]
    residuals = np.vstack(
        [planes @ [1, 0], planes[:100] @ [0.65, np.sqrt(1 - 0.65**2)]]
    )
    matrix = np.hstack([np.full((len(residuals), 1), 2), residuals])
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix)),
        search=SearchConfig(1, tile=8, audit_every=9999),
    )
    found = set(rows(result.links, "high", "low"))
    expected = exact_similar_pairs(matrix)
    assert len(expected) == 100 and found <= expected
    assert len(found) >= 95


@pytest.mark.parametrize("size", [2000, 20_000])
def test_buckets_bound_size_and_estimate_collision_probability_on_correlated_vectors(
    spark, monkeypatch, size
):
    monkeypatch.setattr(projection_trees, "MAX_TASK_MEMBERS", 6000)
    planes = np.linalg.qr(np.random.default_rng(6).normal(size=(size // 2, 63, 2)))[0]
    # Any two vectors have a cosine similarity near 0.7, and each has one neighbour at 0.9.
    residuals = np.vstack([planes @ [1, 0], planes @ [2 / 3, np.sqrt(5) / 3]])
    nodes_df = make_embeddings_df(
        spark, enumerate(np.hstack([np.full((size, 1), np.sqrt(7 / 3)), residuals]))
    )
    with ScratchDir(spark) as scratch:
        nodes_df = nodes_df.selectExpr("vec_id AS node", "embedding AS vector")
        buckets = (
            projection_trees.build_leaf_buckets(nodes_df, range(12), 64, 0.9, scratch)
            .toArrow()
            .to_pandas()
        )
    assert (
        buckets.groupby("pool").size().between(30, 64).all()
        and len(buckets) == 12 * size
    )
    collision_rate = (
        buckets.assign(pair=buckets.node % (size // 2))
        .duplicated(["pool", "pair"], keep=False)
        .mean()
    )
    assert 0.7 * collision_rate <= buckets.chance.mean() <= 1.1 * collision_rate


def test_handles_edge_case_rows(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
        [1, float("-inf")],
    ] * 2
    valid = [
        (1, [1, 0]),
        (2, [1, -0.0]),
        (2, [1, -0.0]),
        (3, [1e300, 1e299]),
        (4, [1e-300, 0]),
        (5, [0, 1]),
    ]
    records = [
        *valid,
        (6, [1, 0, 0]),
        (7, [2, 0.1, 0]),
        (None, [1, 0]),
        *enumerate(invalid, 100),
    ]
    assert row_counts(
        find_near_duplicate_vectors(make_embeddings_df(spark, records)).rows
    ) == Counter(
        [
            (1, 3, 1, True),
            *((vec_id, 3, 1, False) for vec_id in (2, 2, 3, 4)),
            (5, 0, 5, True),
        ]
        + [(6, 1, 6, True), (7, 1, 6, False), (None, 0, None, True)]
        + [(vec_id, 0, vec_id, True) for vec_id, _ in enumerate(invalid, 100)]
    )


def test_clusters_vectors_with_mixed_dimensions_and_extreme_magnitudes(spark):
    scales = np.logspace(-300, 300, 20)
    vectors = [
        *np.outer(scales, [1, 2]),
        *np.outer(scales, [-1, -2]),
        *np.outer(scales, [1, 2, 0]),
        None,
    ]
    result = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors, -20)),
        search=SearchConfig(family_size=10),
    )
    expected = [
        (vec_id, 19, vec_id // 20 * 20, vec_id % 20 == 0) for vec_id in range(-20, 40)
    ]
    assert row_counts(result.rows) == Counter([*expected, (40, 0, 40, True)])
    assert row_counts(result.families, "family") == {(-20,): 20, (0,): 20, (20,): 20}


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).rows.count() == 0


def test_query_matches_brute_force(spark, tiny_data):
    matrix = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(tiny_data, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    result = near_duplicate_embeddings(spark, tiny_data)
    assert row_counts(result.drop("audited_recall")) == reference_clusters(matrix)
    assert set(rows(result, "audited_recall")) == {(None,)}


def test_query_finds_transitive_duplicates_and_reports_recall(spark, tmp_path):
    rng = np.random.default_rng(7)
    steps = rng.normal(size=(400, 3, 64)) * np.array([1, 0.4, 0.4])[:, None]
    matrix = rng.permutation(steps.cumsum(axis=1).reshape(-1, 64))
    make_embeddings_df(spark, enumerate(matrix)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = near_duplicate_embeddings(spark, str(tmp_path))
    assert row_counts(result.drop("audited_recall")) == reference_clusters(matrix)
    assert set(rows(result, "audited_recall")) == {(1,)}
