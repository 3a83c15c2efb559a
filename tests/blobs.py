"""A small synthetic classification dataset for the classifier tests."""

import numpy as np
import pyarrow as pa

from foldmill.functions.arrow import matrix_to_list_array


def make_blobs(spark, n_rows=400, n_features=5, seed=0):
    """Generate three overlapping classes and a singleton class, with a constant, a binary and a duplicate feature.

    A third of the rows share one feature vector but have conflicting labels.
    """
    rng = np.random.default_rng(seed)
    labels = rng.choice(3, n_rows, p=[0.55, 0.3, 0.15])
    features = (
        rng.normal(size=(n_rows, n_features))
        + 2.5 * rng.normal(size=(3, n_features))[labels]
    )
    features = np.column_stack(
        [features, np.zeros(n_rows), features[:, 1] > 0, features[:, 0]]
    )
    n_duplicates = n_rows // 3
    features[:n_duplicates], labels[:n_duplicates] = features[0], rng.choice(
        2, n_duplicates, p=[0.9, 0.1]
    )
    labels[-1] = 3
    table = pa.table(
        {
            "id": np.arange(n_rows),
            "label": labels,
            "features": matrix_to_list_array(features),
        }
    )
    return spark.createDataFrame(table)


def probabilities(model, dataset) -> np.ndarray:
    return np.array(
        model.transform(dataset.rows).toArrow().sort_by("id")["probability"].to_pylist()
    )


def confusion_cells(confusion_df) -> dict:
    return (
        confusion_df.toArrow()
        .to_pandas()
        .groupby(["fit", "label", "prediction"])
        .n_rows.sum()
        .to_dict()
    )
