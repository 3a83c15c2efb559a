"""Feature extraction stage: build the Raw, PCA and LDA representations of a preprocessed table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldmill.functions.jobs import map_concurrently
from foldmill.functions.sqltext import quoted
from foldmill.operators.encoding import feature_array, validate_training_data
from foldmill.operators.profile import columns_of_kind
from foldmill.operators.projections import (
    DEFAULT_N_DISCRIMINANTS,
    Projection,
    fit_lda,
    fit_pca,
)
from foldmill.operators.scatter import ScatterMatrices, compute_scatter
from foldmill.sources.store import Store


def fit_projections(
    scatter: ScatterMatrices, n_discriminants: int = DEFAULT_N_DISCRIMINANTS
) -> dict[str, Projection]:
    """Fit PCA and LDA projections, keyed by method. Omit any with no components, such as LDA on a single class."""
    projections = fit_pca(scatter).projection(), fit_lda(scatter, n_discriminants)
    return {
        projection.method: projection
        for projection in projections
        if len(projection.axes)
    }


def project_all(
    vectors_df: DataFrame, projections: Mapping[str, Projection]
) -> dict[str, DataFrame]:
    """Return the raw and projected DataFrames, each with a `features` array, keyed by representation name."""
    return {"Raw": vectors_df} | {
        name: projection.transform(vectors_df)
        for name, projection in projections.items()
    }


def save_projections(projections: Mapping[str, Projection], store: Store) -> None:
    store.write_json(
        "projections", [projection.to_dict() for projection in projections.values()]
    )


def load_projections(store: Store) -> dict[str, Projection]:
    return {
        payload["method"]: Projection.from_dict(payload)
        for payload in store.read_json("projections")
    }


@dataclass(frozen=True)
class Representations:
    """The fitted projections and, per representation, a table of the same rows with `keys`, `label` and `features`."""

    keys: Sequence[str]
    vectors: dict[str, DataFrame]
    projections: dict[str, Projection]

    @classmethod
    def load(cls, store: Store) -> Representations:
        """Load the tables and projections written by `build_representations`."""
        report = store.read_json("representations")
        keys = report["keys"]
        vectors = {
            name: store.read_table(_table_name(name), [metadata["version"]]).select(
                *map(quoted, keys),
                "label",
                feature_array(metadata["columns"]).alias("features"),
            )
            for name, metadata in report["tables"].items()
        }
        return cls(keys, vectors, load_projections(store))


def build_representations(
    df: DataFrame,
    keys: Sequence[str],
    store: Store,
    n_discriminants: int = DEFAULT_N_DISCRIMINANTS,
) -> Representations:
    """Write each representation of `df`, which must contain `keys`, a numeric `label` and finite features.

    Also writes the `projections` and a `representations` report with each table's shape and
    the explained variance of each principal component.
    """
    feature_columns = [name for name in df.columns if name not in (*keys, "label")]
    validate_training_data(df, feature_columns, "label")
    if "label" not in columns_of_kind(df, "numeric"):
        raise ValueError("label must be numeric")
    vectors_df = df.select(
        *map(quoted, keys), "label", feature_array(feature_columns).alias("features")
    )
    scatter = compute_scatter(vectors_df, "label")
    projections = fit_projections(scatter, n_discriminants)

    def write_representation(name: str) -> dict:
        columns, wide_df = feature_columns, df
        if projection := projections.get(name):
            columns = projection.columns
            score_exprs = (
                f"features[{index}] AS {column}" for index, column in enumerate(columns)
            )
            wide_df = projection.transform(vectors_df).selectExpr(
                *map(quoted, keys), *score_exprs, "label"
            )
        store.write_table(_table_name(name), wide_df)
        return {
            "n_rows": scatter.n_rows,
            "columns": columns,
            "version": store.versions(_table_name(name))[-1],
        }

    names = ["Raw", *projections]
    table_metadata = dict(
        zip(
            names,
            map_concurrently(df.sparkSession, write_representation, names),
            strict=True,
        )
    )
    save_projections(projections, store)
    report = {
        "keys": list(keys),
        "tables": table_metadata,
        "explained_variance": fit_pca(scatter).report(),
    }
    store.write_json("representations", report)
    return Representations.load(store)


def _table_name(representation: str) -> str:
    return f"representation_{representation.lower()}"
