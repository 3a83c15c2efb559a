"""Reduce dimensionality with PCA and LDA, and summarize class distributions along the components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldmill.functions.frames import entries, create_local_df, union_all
from foldmill.functions.sqltext import is_finite
from foldmill.operators import distributions
from foldmill.operators.projections import fit_lda, fit_pca
from foldmill.operators.scatter import compute_scatter
from foldmill.plans import representations
from foldmill.plans.preprocessing import Preprocessor
from foldmill.queries.inputs import (
    SHAPE_FEATURES,
    SPECIMEN_KEYS,
    build_specimen_vectors,
    specimens,
)
from foldmill.sources.files import checkpointed
from foldmill.sources.lab import TARGET, read_table
from foldmill.sources.store import Store

EMBEDDING_DIM = 64


def _pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors_df = build_specimen_vectors(spark, data_dir)
    return fit_pca(compute_scatter(vectors_df)).projection().transform(vectors_df)


def _lda_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, vectors_df = build_specimen_vectors(spark, data_dir)
    return fit_lda(compute_scatter(vectors_df, "label")).transform(vectors_df)


def _explode_components(scores_df: DataFrame) -> DataFrame:
    exploded_df = entries(scores_df, "features", "axis", "score")
    return exploded_df.selectExpr(
        *SPECIMEN_KEYS, "axis + 1 AS component", "label", "score"
    )


def pca_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the explained variance per principal component, marking above-average components as `selected`."""
    _, vectors_df = build_specimen_vectors(spark, data_dir)
    rows = [
        list(component.values())
        for component in fit_pca(compute_scatter(vectors_df)).report()
    ]
    ratios_schema = "ratio double, cumulative_ratio double, mean_ratio double"
    return create_local_df(
        spark,
        rows,
        f"component int, variance double, {ratios_schema}, selected boolean",
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each labelled specimen onto the selected principal components."""
    return _explode_components(_pca_scores(spark, data_dir))


def lda_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each labelled specimen onto up to three discriminants that best separate the varieties."""
    return _explode_components(_lda_scores(spark, data_dir))


def projection_axes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the PCA and LDA projections for new data, and return each component's feature coefficients."""
    preprocessor, vectors_df = build_specimen_vectors(spark, data_dir)
    projections = representations.fit_projections(compute_scatter(vectors_df, "label"))
    store = Store(spark, out_dir)
    preprocessor.save(store)
    representations.save_projections(projections, store)
    rows = [
        (method, component, feature, coefficient)
        for method, projection in projections.items()
        for component, axis in enumerate(projection.axes.tolist(), start=1)
        for feature, coefficient in zip(preprocessor.features, axis, strict=True)
    ]
    return create_local_df(
        spark, rows, "method string, component int, feature string, coefficient double"
    )


def build_representations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the Raw, PCA and LDA tables of the cleaned specimens, and return their union."""
    labelled_df = SHAPE_FEATURES.labelled(specimens(spark, data_dir))
    cleaned_df = (
        Preprocessor.fit(labelled_df, SHAPE_FEATURES)
        .transform(labelled_df)
        .drop(TARGET)
    )
    result = representations.build_representations(
        cleaned_df, SPECIMEN_KEYS, Store(spark, out_dir)
    )
    return union_all(
        vectors_df.select(
            *SPECIMEN_KEYS, F.lit(name).alias("representation"), "label", "features"
        )
        for name, vectors_df in result.vectors.items()
    )


def _stored(scores_df: DataFrame, n_components: int) -> DataFrame:
    """Checkpoint the leading component scores to avoid recomputation in summaries that first scan for their range."""
    return checkpointed(
        scores_df.selectExpr(TARGET, f"slice(features, 1, {n_components}) AS features")
    )


def pca_projection_grid(
    spark: SparkSession, data_dir: str, n_cells: int = 50
) -> DataFrame:
    """Count specimens per variety and grid cell for a binned scatter plot of the first two principal components."""
    axes = {"cell_x": "get(features, 0)", "cell_y": "get(features, 1)"}
    return distributions.class_grid(
        _stored(_pca_scores(spark, data_dir), 2), axes, TARGET, n_cells
    )


def lda_projection_grid(
    spark: SparkSession, data_dir: str, n_cells: int = 20
) -> DataFrame:
    """Count specimens per variety and grid cell for a binned scatter plot of the three discriminants."""
    axes = {
        "cell_x": "get(features, 0)",
        "cell_y": "get(features, 1)",
        "cell_z": "get(features, 2)",
    }
    return distributions.class_grid(
        _stored(_lda_scores(spark, data_dir), 3), axes, TARGET, n_cells
    )


def _first_discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(_lda_scores(spark, data_dir), 1).selectExpr(
        TARGET, "get(features, 0) AS LD1"
    )


def class_density(spark: SparkSession, data_dir: str, n_points: int = 200) -> DataFrame:
    """Estimate each variety's smoothed density along the first discriminant to show class overlap."""
    return distributions.class_density(
        _first_discriminant(spark, data_dir), "LD1", TARGET, n_points
    )


def lda_histogram(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute per-variety histograms of the first discriminant on shared bins, to plot with `class_density`."""
    return distributions.class_histogram(
        _first_discriminant(spark, data_dir), ["LD1"], TARGET, n_bins
    ).drop("measure")


def _read_complete_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    is_complete = f"size(embedding) = {EMBEDDING_DIM} AND forall(embedding, x -> {is_finite('x')})"
    df = read_table(spark, data_dir, "embeddings").where(is_complete)
    return df.selectExpr(
        "vec_id", "label", "CAST(embedding AS ARRAY<DOUBLE>) AS features"
    )


def _length(vector_expr: str) -> str:
    return f"sqrt(aggregate({vector_expr}, 0D, (total, x) -> total + x * x))"


def pca_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project standardized embeddings onto the principal components with above-average variance.

    The result includes the L2 norms of the scores and the residual.
    """
    vectors_df = _read_complete_embeddings(spark, data_dir)
    pca = fit_pca(compute_scatter(vectors_df), standardize=True)
    n_selected = pca.n_selected
    scores_expr = f"slice(features, 1, {n_selected})"
    residual_expr = f"slice(features, {n_selected + 1}, {EMBEDDING_DIM})"
    projected_df = pca.projection(EMBEDDING_DIM).transform(vectors_df)
    return projected_df.selectExpr(
        "vec_id",
        "label",
        f"{n_selected} AS n_components",
        f"{scores_expr} AS scores",
        f"{_length(scores_expr)} AS score_norm",
        f"{_length(residual_expr)} AS residual_norm",
    )


def lda_wide_vectors(
    spark: SparkSession, data_dir: str, n_components: int | None = None
) -> DataFrame:
    """Project labelled embeddings onto their discriminants, by default as many as the number of classes allows."""
    vectors_df = _read_complete_embeddings(spark, data_dir).where("label IS NOT NULL")
    projection = fit_lda(compute_scatter(vectors_df, "label"), n_components)
    n_axes = len(projection.axes)
    return projection.transform(vectors_df.where(F.lit(n_axes > 0))).selectExpr(
        "vec_id",
        "label",
        f"{n_axes} AS n_components",
        "features AS scores",
        f"{_length('features')} AS score_norm",
    )
