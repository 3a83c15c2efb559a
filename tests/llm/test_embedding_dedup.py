"""Tests for embedding deduplication against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from foldmill.functions.arrow import matrix_to_list_array
from foldmill.functions.frames import create_local_df
from foldmill.llm import cliques, embedding_dedup
from foldmill.llm.batches import map_sorted_groups
from foldmill.llm.binary_codes import Quantiser, learn_rotation
from foldmill.llm.embedding_dedup import group_similar_embeddings
from tests.helpers import to_pandas
from tests.llm.prose import find_connected_components

SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def compute_embedding_groups(spark, vectors, **options):
    embeddings_df = spark.createDataFrame(
        pa.table(
            {
                "vec_id": np.arange(len(vectors)),
                "embedding": matrix_to_list_array(vectors),
            }
        )
    )
    return to_pandas(group_similar_embeddings(embeddings_df, **options), "vec_id")


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    rng = np.random.default_rng(0)
    scores = rng.standard_normal((2000, 16)) * np.geomspace(1, 0.05, 16)
    initial, learned = (
        learn_rotation(scores, np.random.default_rng(1), n_iterations)
        for n_iterations in (0, 30)
    )
    np.testing.assert_allclose(learned @ learned.T, np.eye(16), atol=1e-12)
    errors = [
        np.square(np.sign(scores @ rotation) - scores @ rotation).sum()
        for rotation in (initial, learned)
    ]
    assert errors[1] < errors[0]


def test_bits_are_balanced_for_anisotropic_vectors():
    rng = np.random.default_rng(0)
    sample = normalize_vectors(rng.standard_normal((3000, 24)) + 1.5)
    bit_means = np.unpackbits(
        Quantiser.fit(sample, rng).encode(sample).view(np.uint8), axis=1
    ).mean(axis=0)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6


@pytest.mark.parametrize("offset", [0.0, 0.8])
def test_high_recall_and_no_false_positives_near_threshold(spark, offset):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.standard_normal((1500, 64)) + offset)
    vectors = np.concatenate(
        [
            base,
            rotate_vectors(base[:700], 0.9001, rng),
            rotate_vectors(base[700:1000], 0.8999, rng),
        ]
    )
    result = compute_embedding_groups(
        spark, vectors * rng.uniform(0.1, 9, (len(vectors), 1)), sample_rows=800
    )
    expected_degrees = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (result.n_links <= expected_degrees).all()
    assert result.n_links.sum() >= 0.97 * expected_degrees.sum()


@pytest.mark.parametrize(
    "least_sampled", [cliques.LEAST_SAMPLED, np.inf], ids=["clique", "no clique"]
)
def test_tiling_skewed_groups_counts_each_link_once(spark, monkeypatch, least_sampled):
    monkeypatch.setattr(cliques, "LEAST_SAMPLED", least_sampled)
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((150, 48)))
    angles = np.arange(8)[:, None] * 0.28
    chain = np.cos(angles) * base[[2]] + np.sin(angles) * rotate_vectors(
        base[[2]], 0, rng
    )
    vectors = rng.permutation(
        np.concatenate(
            [base, rotate_vectors(base[[0] * 120], 0.995, rng), base[[1] * 100], chain]
        )
    )
    result = compute_embedding_groups(spark, vectors, block_rows=40)
    adjacency = vectors @ vectors.T >= 0.9
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result.component_id.tolist() == find_connected_components(
        len(vectors), lambda i, j: adjacency[i, j]
    )
    assert result.kept.equals(result.vec_id == result.component_id)


def test_clique_members_are_fully_connected_and_have_same_dimension():
    rng = np.random.default_rng(4)
    centre = normalize_vectors(rng.standard_normal((1, 3)))
    vectors = rotate_vectors(centre[[0] * 2000], rng.uniform(0.9, 1, (2000, 1)), rng)
    dimensions = rng.choice([3, 4], len(vectors))
    clique_ids = cliques.Cliques.fit(vectors, dimensions, 0.9, 0.01).assign(
        vectors, dimensions
    )
    assert len(set(clique_ids)) > 2
    for clique_id in set(clique_ids) - {0}:
        members = vectors[clique_ids == clique_id]
        assert (members @ members.T).min() >= 0.9 and len(
            set(dimensions[clique_ids == clique_id])
        ) == 1


def test_dense_cluster_is_compared_only_with_surrounding_vectors(spark, monkeypatch):
    def map_sorted_groups_spy(tiles_df, keys, *args):
        monkeypatch.undo()
        block_counts_df = (
            tiles_df.where("clique > 0")
            .groupBy(*keys)
            .agg(F.count_distinct("block").alias("n"))
        )
        clique_blocks_by_tile.extend(row.n for row in block_counts_df.collect())
        return map_sorted_groups(tiles_df, keys, *args)

    clique_blocks_by_tile = []
    rng = np.random.default_rng(5)
    monkeypatch.setattr(embedding_dedup, "map_sorted_groups", map_sorted_groups_spy)
    base = normalize_vectors(rng.standard_normal((2000, 48)))
    dense_cluster = rotate_vectors(base[[0] * 1000], 0.995, rng)
    border_vectors = rotate_vectors(base[[0] * 3], 0.95, rng)
    vectors = np.concatenate([base, dense_cluster, dense_cluster[:5], border_vectors])
    result = compute_embedding_groups(spark, vectors, block_rows=20)
    adjacency = vectors @ vectors.T >= 0.9
    assert result.n_links.tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert result.component_id.tolist() == [
        *range(len(base)),
        *[0] * (len(vectors) - len(base)),
    ]
    assert set(clique_blocks_by_tile) == {1}


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e299]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (None, [3.0, 0.1]),
        (22, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = create_local_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], SCHEMA
    ).withColumns({"node": F.lit(1), "id": F.lit(2)})
    assert group_similar_embeddings(embeddings_df).orderBy("vec_id").collect() == [
        (None, 3, 20, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 3, 20, True),
        *[(21, 3, 20, False)] * 2,
        (22, 0, 22, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(create_local_df(spark, [], SCHEMA)).collect() == []
