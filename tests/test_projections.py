"""Tests for PCA and LDA projections and their summaries against NumPy reference implementations."""

from collections import Counter

import numpy as np
import pytest

from foldmill.functions.frames import create_local_df
from foldmill.operators.projections import LinearDiscriminants, PrincipalComponents
from foldmill.plans.preprocessing import Preprocessor
from foldmill.plans.representations import build_representations, load_projections
from foldmill.queries import projections
from foldmill.queries.inputs import SHAPE_FEATURES, specimens
from tests import by_hand
from tests.awkward_tables import generate_edge_case_rows, write_table
from tests.helpers import read_pandas, to_pandas


@pytest.fixture(scope="module")
def expected(data_dir):
    features, labels, class_names = by_hand.load_preprocessed_specimens(data_dir)
    axes = {
        "PCA": by_hand.compute_principal_axes(features)[0],
        "LDA": by_hand.compute_discriminant_axes(features, labels),
    }
    scores = {"Raw": features} | {
        method: features @ method_axes.T for method, method_axes in axes.items()
    }
    return {
        "axes": axes,
        "scores": scores,
        "varieties": np.array(class_names, dtype=object)[labels],
    }


def test_collinear_points_have_one_principal_component(spark):
    df = create_local_df(
        spark, [([1e9 + x, 1e9 + x],) for x in (1, 2, 3)], "features array<double>"
    )
    scores = PrincipalComponents().fit(df).transform(df).collect()
    np.testing.assert_allclose(
        [row.features for row in scores], [[-(2**0.5)], [0], [2**0.5]], atol=1e-6
    )


def test_pca_spectrum_matches_numpy(spark, data_dir, expected):
    actual = to_pandas(projections.pca_spectrum(spark, data_dir), "component")
    _, variances = by_hand.compute_principal_axes(expected["scores"]["Raw"])
    np.testing.assert_allclose(actual.variance, variances, atol=1e-11)
    np.testing.assert_allclose(
        actual.cumulative_ratio, np.cumsum(variances) / variances.sum(), atol=1e-11
    )
    assert actual.selected.tolist() == list(variances > variances.mean())


@pytest.mark.parametrize(
    ("method", "job"),
    [("PCA", projections.pca_project), ("LDA", projections.lda_project)],
)
def test_projection_scores_match_numpy(spark, data_dir, expected, method, job):
    actual = to_pandas(job(spark, data_dir)).pivot(
        index="specimen_id", columns="component", values="score"
    )
    np.testing.assert_allclose(actual, expected["scores"][method], atol=1e-8)


def test_saved_projections_reproduce_scores(spark, data_dir, expected, store):
    actual = to_pandas(projections.projection_axes(spark, data_dir, store.root))
    vectors = Preprocessor.load(store).vectors(
        SHAPE_FEATURES.labelled(specimens(spark, data_dir))
    )
    for method, projection in load_projections(store).items():
        coefficients = actual[actual.method == method].coefficient
        np.testing.assert_allclose(
            coefficients, expected["axes"][method].ravel(), atol=1e-8
        )
        scores = np.stack(
            to_pandas(projection.transform(vectors), "specimen_id").features
        )
        np.testing.assert_allclose(scores, expected["scores"][method], atol=1e-8)


def test_representations_match_numpy(spark, data_dir, expected, store):
    actual = to_pandas(
        projections.build_representations(spark, data_dir, store.root), "specimen_id"
    )
    for name, scores in expected["scores"].items():
        np.testing.assert_allclose(
            np.stack(actual[actual.representation == name].features), scores, atol=1e-8
        )
    assert store.read_table("representation_lda").columns == [
        "specimen_id",
        "LD1",
        "LD2",
        "LD3",
        "label",
    ]


def assign_grid_cells(values, n_cells):
    return np.minimum(
        1 + np.floor((values - values.min(axis=0)) / np.ptp(values, axis=0) * n_cells),
        n_cells,
    )


@pytest.mark.parametrize(
    ("job", "method", "columns", "n_cells"),
    [
        (projections.pca_projection_grid, "PCA", ["cell_x", "cell_y"], 50),
        (projections.lda_projection_grid, "LDA", ["cell_x", "cell_y", "cell_z"], 20),
        (projections.lda_histogram, "LDA", ["bin"], 50),
    ],
)
def test_grid_cell_counts_match_numpy(
    spark, data_dir, expected, job, method, columns, n_cells
):
    actual = (
        to_pandas(job(spark, data_dir))
        .set_index(["variety", *columns])
        .n_rows.to_dict()
    )
    cell_indices = assign_grid_cells(
        expected["scores"][method][:, : len(columns)], n_cells
    )
    assert actual == Counter(zip(expected["varieties"], *cell_indices.T, strict=True))


def test_class_density_matches_gaussian_kde(spark, data_dir, expected):
    actual = to_pandas(projections.class_density(spark, data_dir), "point")
    scores = expected["scores"]["LDA"][:, 0]
    assert set(actual.variety) == {
        name for name, size in Counter(expected["varieties"]).items() if size > 1
    }
    grid = np.linspace(scores.min(), scores.max(), 200)
    for variety, rows in actual.groupby("variety"):
        class_scores = scores[expected["varieties"] == variety]
        bandwidth = class_scores.std(ddof=1) * len(class_scores) ** -0.2
        density = np.exp(-0.5 * ((grid[:, None] - class_scores) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(
            rows[["x", "density"]], np.column_stack([grid, density]), atol=1e-7
        )


def load_valid_embeddings(data_dir):
    embeddings = (
        read_pandas(data_dir, "embeddings")
        .dropna(subset="embedding")
        .sort_values("vec_id")
    )
    return embeddings[
        [
            len(vector) == 64 and np.isfinite(vector).all()
            for vector in embeddings.embedding
        ]
    ]


def test_pca_wide_vectors_matches_numpy(spark, data_dir):
    actual = to_pandas(projections.pca_wide_vectors(spark, data_dir), "vec_id")
    vectors = np.stack(load_valid_embeddings(data_dir).embedding).astype(float)
    vectors = (vectors - vectors.mean(axis=0)) / np.where(
        np.ptp(vectors, axis=0), vectors.std(axis=0), 1
    )
    axes, _ = by_hand.compute_principal_axes(vectors)
    np.testing.assert_allclose(np.stack(actual.scores), vectors @ axes.T, atol=1e-8)
    np.testing.assert_allclose(
        actual.residual_norm, np.linalg.norm(vectors - vectors @ axes.T @ axes, axis=1)
    )


def test_lda_wide_vectors_clamps_n_components(spark, data_dir, caplog):
    actual = to_pandas(
        projections.lda_wide_vectors(spark, data_dir, n_components=500), "vec_id"
    )
    labelled = load_valid_embeddings(data_dir).dropna(subset="label")
    vectors = np.stack(labelled.embedding).astype(float)
    scores = (vectors - vectors.mean(axis=0)) @ by_hand.compute_discriminant_axes(
        vectors, labelled.label.to_numpy(), 64
    ).T
    np.testing.assert_allclose(np.stack(actual.scores), scores, atol=1e-8)
    np.testing.assert_allclose(actual.score_norm, np.linalg.norm(scores, axis=1))
    assert "cannot fit 500 discriminants" in caplog.text


def test_single_class_has_no_discriminants(spark, tmp_path):
    tables = generate_edge_case_rows()
    write_table(
        tmp_path,
        "specimens",
        [row | {"variety": "only"} for row in tables["specimens"]],
    )
    write_table(
        tmp_path, "embeddings", [row | {"label": 1} for row in tables["embeddings"]]
    )
    for job in (
        projections.lda_project,
        projections.lda_wide_vectors,
        projections.class_density,
    ):
        assert job(spark, tmp_path).collect() == []
    assert projections.lda_projection_grid(spark, tmp_path).collect() == [
        ("only", 1, 1, 1, 240)
    ]
    assert set(
        to_pandas(projections.build_representations(spark, tmp_path)).representation
    ) == {"Raw", "PCA"}
    with pytest.raises(ValueError, match="two classes"):
        LinearDiscriminants().fit(
            spark.range(5).selectExpr("0 AS label", "array(id * 1D) AS features")
        )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["id AS x"], "absent columns: label"),
        (["id AS x", "'a' AS label"], "label must be numeric"),
        (["'a' AS x", "0 AS label"], "non-numeric features: x"),
    ],
)
def test_build_representations_rejects_invalid_schema(spark, store, columns, message):
    with pytest.raises(ValueError, match=message):
        build_representations(spark.range(3).selectExpr("id", *columns), ["id"], store)
