"""Train, save and apply an end-to-end model: preprocessing, projection, classification and label decoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.learners.base import Classifier, Learner
from foldmill.learners.catalog import (
    STANDARD_LEARNERS,
    classifier_from_dict,
    classifier_to_dict,
)
from foldmill.learners.selection import Grid, grid_search
from foldmill.operators.folds import Folding
from foldmill.operators.projections import Projection
from foldmill.operators.scatter import compute_scatter
from foldmill.operators.stages import FittedStage
from foldmill.plans.comparison import Comparison, publish_results, build_training_sets
from foldmill.plans.preprocessing import Layout, Preprocessor
from foldmill.plans.representations import fit_projections, project_all
from foldmill.sources.files import checkpointed
from foldmill.sources.store import Store


@dataclass(eq=False)
class Deployment(FittedStage):
    """A fitted pipeline that classifies each raw row independently, in batch or streaming mode.

    Replaces the feature columns with `probability` (one entry per class, in sorted order),
    `predicted` (the predicted class) and `confidence` (the probability of that class).
    """

    preprocessor: Preprocessor
    projection: Projection | None
    classifier: Classifier

    @classmethod
    def train(
        cls, df: DataFrame, roles: Layout, learner: Learner, **params: object
    ) -> Deployment:
        """Fit the preprocessor and a single classifier on all labelled rows."""
        labelled_df = roles.labelled(df)
        preprocessor = Preprocessor.fit(labelled_df, roles)
        vectors_df = preprocessor.vectors(labelled_df)
        return cls(
            preprocessor,
            None,
            learner.fit_table(
                vectors_df, roles.keys, len(preprocessor.classes), **params
            ),
        )

    def vectors(self, df: DataFrame) -> DataFrame:
        """Convert raw rows to classifier input, with a `features` array and `label` where known."""
        vectors_df = self.preprocessor.vectors(df)
        return self.projection.transform(vectors_df) if self.projection else vectors_df

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.classifier.transform(self.vectors(dataset))
        output_columns = {
            "predicted": self.preprocessor.labels.decode("prediction"),
            "confidence": F.array_max("probability"),
        }
        return scored_df.withColumns(output_columns).drop(
            "features", "label", "prediction"
        )

    def save(self, store: Store, version: int | None = None) -> None:
        """Write all pipeline stages to the store as a single `model` document."""
        payload = {
            "preprocessor": self.preprocessor.to_dict(store),
            "projection": self.projection.to_dict() if self.projection else None,
            "classifier": classifier_to_dict(self.classifier, store),
        }
        store.write_json("model", payload, version)

    @classmethod
    def load(cls, store: Store) -> Deployment:
        payload = store.read_json("model")
        projection = (
            Projection.from_dict(payload["projection"])
            if payload["projection"]
            else None
        )
        classifier = classifier_from_dict(payload["classifier"], store)
        return cls(
            Preprocessor.from_dict(payload["preprocessor"], store),
            projection,
            classifier,
        )


def deploy_best(
    df: DataFrame,
    roles: Layout,
    store: Store,
    learners: Sequence[Learner] = STANDARD_LEARNERS,
    grids: Mapping[str, Grid] | None = None,
    folding: Folding = Folding(),
) -> dict:
    """Compare the learners on every representation, refit the best model on all labelled rows and save it.

    Writes the comparison results and `model`, and returns the best model's identifiers and scores.
    If its learner has a parameter grid, it is tuned again on the outer folds for the final fit.
    """
    labelled_df = roles.labelled(df)
    preprocessor = Preprocessor.fit(labelled_df, roles)
    vectors_df = checkpointed(preprocessor.vectors(labelled_df))
    projections = fit_projections(compute_scatter(vectors_df, "label"))
    training_sets = build_training_sets(
        project_all(vectors_df, projections), roles.keys, folding
    )
    comparison = Comparison(training_sets, Store(store.spark), learners, grids)
    comparison.run()
    publish_results(comparison, store)

    best_model = store.read_json("best_model")
    if best_model["classifier"] is None:
        raise ValueError("no classifier could be scored")
    learner = next(
        learner for learner in learners if learner.name == best_model["classifier"]
    )
    training_set = training_sets[best_model["representation"]]
    grid = comparison.grid(learner)
    classifier = (
        grid_search(learner, training_set, grid)[1]
        if grid
        else learner.fit(training_set)
    )
    Deployment(
        preprocessor, projections.get(best_model["representation"]), classifier
    ).save(store)
    return best_model
