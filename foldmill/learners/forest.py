"""Decision trees and random forests.

Maximum depth, minimum split size and tree count only stop growth early. A grid search therefore trains
one forest per data split, criterion and leaf size, and derives the other candidates by truncating it, with
exactly the same results as training them separately: 4 forests cover the 72 default candidates. The forests
in a search share their scans, in batches as large as the limit on stored nodes allows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.columns import array_argmax
from foldmill.functions.frames import union_all
from foldmill.functions.sequences import chunks, group_indices_by
from foldmill.functions.sqltext import array_of, literal
from foldmill.learners.base import Classifier, Learner
from foldmill.learners.bins import MAX_BINS
from foldmill.learners.blocks import CONFUSION_SCHEMA, summed_tallies, tally
from foldmill.learners.node_runs import unpack_node_table, pack_node_table
from foldmill.learners.training import FitSpec, TrainingSet
from foldmill.learners.tree_growth import (
    Forest,
    grow_forests,
    map_tree_votes,
    wave_pairs,
)
from foldmill.learners.tree_splits import (
    CRITERIA,
    MAX_DEPTH,
    NODE_POSITION_MASK,
    GrowthConfig,
)
from foldmill.learners.tree_votes import (
    GrowthLimits,
    VoteHandler,
    map_votes,
    with_votes,
)
from foldmill.sources.files import checkpointed
from foldmill.sources.scratch import ScratchStore
from foldmill.sources.store import Store

# Maximum number of rows in a node for a single task to build its entire subtree.
MAX_SUBTREE_ROWS = 250_000
# Maximum number of values (160 MB) in the trees held by a task.
MAX_BROADCAST_VALUES = 20_000_000
# Number of row batches whose nodes a search stores before scoring and dropping them.
MAX_STORED_BATCHES = 4


@dataclass(eq=False)
class ForestModel(Classifier):
    """One or more trees stored as a table of node chunks. Probabilities are the mean leaf class proportions."""

    kind = "forest"
    runs: DataFrame
    limits: GrowthLimits
    n_classes: int
    max_broadcast_values: int = MAX_BROADCAST_VALUES

    @property
    def nodes(self) -> DataFrame:
        """One row per node, in NODE_SCHEMA."""
        return unpack_node_table(self.runs, self.n_classes)

    def _with_probability(self, dataset: DataFrame) -> DataFrame:
        votes_df = with_votes(
            dataset, self.runs, self.limits, self.n_classes, self.max_broadcast_values
        )
        prob_sql = "aggregate(votes, 0D, (total, vote) -> total + vote, total -> transform(votes, v -> v / rint(total)))"
        return votes_df.withColumn("probability", F.expr(prob_sql)).drop("votes")

    def describe(self, feature_names: Sequence[str]) -> DataFrame:
        """Return one row per node, with its `tree` and `path`: 'T' for the root, then 'L' or 'R' per branch."""
        return self.nodes.selectExpr(
            "*", "aggregate(counts, 0L, (total, n) -> total + n) AS n_rows"
        ).select(
            F.expr("CAST(shiftright(key, 32) AS INT) AS tree"),
            F.expr(
                f"concat('T', translate(substring(bin(key & {NODE_POSITION_MASK}), 2), '01', 'LR')) AS path"
            ),
            F.expr(
                f"get({literal(list(feature_names))}, CAST(feature AS INT)) AS feature"
            ),
            F.expr("IF(feature >= 0, threshold, NULL) AS threshold"),
            "n_rows",
            F.expr(
                "1 - aggregate(counts, 0D, (total, n) -> total + (n / n_rows) * (n / n_rows)) AS gini"
            ),
            array_argmax("counts").alias("prediction"),
        )

    def to_dict(self, store: Store) -> dict:
        store.write_table("tree_nodes", self.nodes)
        return {
            "nodes": store.versions("tree_nodes")[-1],
            "limits": self.limits,
            "n_classes": self.n_classes,
        }

    @classmethod
    def from_dict(cls, saved: dict, store: Store) -> ForestModel:
        chunks_df = pack_node_table(store.read_table("tree_nodes", [saved["nodes"]]))
        return cls(chunks_df, GrowthLimits(*saved["limits"]), saved["n_classes"])


def _limits_from_params(params: Mapping[str, object]) -> GrowthLimits:
    min_split = max(params["min_split"], 2 * params["min_leaf"])
    return GrowthLimits(
        params["max_depth"] or MAX_DEPTH, min_split, params.get("trees", 1)
    )


def _build_scorer(
    fit_limits: Sequence[Mapping[int, GrowthLimits]],
) -> tuple[list[list[GrowthLimits]], VoteHandler]:
    """Return each forest's distinct limits and a handler that converts votes to confusion counts per fit."""
    variants = [sorted(set(limits_by_fit.values())) for limits_by_fit in fit_limits]

    def score_votes(
        forest_idx: int, labels: np.ndarray, votes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        predictions = dict(
            zip(variants[forest_idx], votes.argmax(axis=2).T, strict=True)
        )
        yield pa.concat_batches(
            [
                tally(i, labels, predictions[limits])
                for i, limits in fit_limits[forest_idx].items()
            ]
        )

    return variants, score_votes


def _sum_confusion_counts(
    count_dfs: Sequence[DataFrame], scratch: ScratchStore
) -> DataFrame:
    """Sum and checkpoint the confusion counts, then drop the input tables from `scratch`."""
    total_df = checkpointed(summed_tallies(union_all(count_dfs)))
    scratch.drop(*count_dfs)
    return total_df


@dataclass
class DecisionTree(Learner):
    """A single tree trained on all rows and features, with thresholds at the edges of 128 quantile bins.

    `criterion` is 'gini' or 'entropy'. A split requires at least `min_split` rows in the node and
    `min_leaf` rows in each child. `max_depth=None` uses the maximum supported depth of 30.
    """

    name = "Decision Tree"
    bagged = False
    defaults = {"criterion": "gini", "max_depth": None, "min_leaf": 1, "min_split": 2}
    # Default hyperparameter grid.
    grid = {
        "criterion": ["gini", "entropy"],
        "max_depth": [None, 10, 20],
        "min_leaf": [1, 3, 5],
        "min_split": [2, 5, 10],
    }

    seed: int = 42
    max_subtree_rows: int = MAX_SUBTREE_ROWS
    max_broadcast_values: int = MAX_BROADCAST_VALUES

    def check(self, params: Mapping[str, object]) -> None:
        super().check(params)
        if params["criterion"] not in CRITERIA:
            raise ValueError(f"criterion must be one of {', '.join(CRITERIA)}")
        if (
            params["max_depth"] is not None
            and not 1 <= params["max_depth"] <= MAX_DEPTH
        ):
            raise ValueError(f"max_depth must be None or lie in 1..{MAX_DEPTH}")
        if (
            params["min_leaf"] < 1
            or params["min_split"] < 2
            or params.get("trees", 1) < 1
        ):
            raise ValueError(
                "min_leaf and trees must be at least 1, and min_split at least 2"
            )

    def fit_all(self, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Classifier]:
        forests, fit_limits = self._plan(data, fits)
        nodes_df = union_all(
            grow_forests(data, forests, self.max_subtree_rows, ScratchStore(data.spark))
        )
        models = {}
        for forest_idx, limits_by_fit in enumerate(fit_limits):
            for fit_idx, limits in limits_by_fit.items():
                forest_df = nodes_df.where(f"forest = {forest_idx}").drop("forest")
                models[fit_idx] = ForestModel(
                    forest_df, limits, data.n_classes, self.max_broadcast_values
                )
        return [models[fit_idx] for fit_idx in range(len(fits))]

    def confusions(self, data: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
        (trees, fit_limits), scratch = self._plan(data, fits), ScratchStore(data.spark)
        variants, scorer = _build_scorer(fit_limits)
        count_dfs = map_tree_votes(
            data, trees, variants, self.max_subtree_rows, scorer, CONFUSION_SCHEMA
        )
        return _sum_confusion_counts(
            [scratch.table(summed_tallies(df)) for df in count_dfs], scratch
        )

    def _plan(
        self, data: TrainingSet, fits: Sequence[FitSpec]
    ) -> tuple[list[Forest], list[dict[int, GrowthLimits]]]:
        """Return the forests to train and, for each, the limits of the fits derived from it, keyed by fit index."""
        groups = group_indices_by(
            fits,
            lambda fit: (fit.split, fit.params["criterion"], fit.params["min_leaf"]),
        )
        forests = []
        fit_limits = [
            {i: _limits_from_params(fits[i].params) for i in group}
            for group in groups.values()
        ]
        for (split, criterion, min_leaf), limits_by_fit in zip(
            groups, fit_limits, strict=True
        ):
            depths, split_sizes, tree_counts = zip(*limits_by_fit.values(), strict=True)
            loosest = GrowthLimits(max(depths), min(split_sizes), max(tree_counts))
            config = GrowthConfig(
                data.n_features,
                data.n_classes,
                self.bagged,
                self.seed,
                criterion,
                min_leaf,
                *loosest,
            )
            forests.append(Forest(split, config, data.bin_edges(split, MAX_BINS)))
        return forests, fit_limits


class RandomForest(DecisionTree):
    """An ensemble of `trees` decision trees, each using a bootstrap sample and sqrt(n_features) features per node."""

    name = "Random Forest"
    bagged = True
    defaults = {**DecisionTree.defaults, "trees": 100}
    # Default hyperparameter grid.
    grid = {
        "criterion": ["gini", "entropy"],
        "max_depth": [None, 10, 20],
        "min_leaf": [1, 3],
        "min_split": [2, 5],
        "trees": [50, 100, 150],
    }

    def confusions(self, data: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
        """Train, score and drop forests in batches, so disk usage does not grow with the size of the search."""
        (forests, fit_limits), scratch = self._plan(data, fits), ScratchStore(
            data.spark
        )
        max_forest_size = max(
            forest.growth.trees * data.sizes(forest.split)[0] for forest in forests
        )
        batch_size = MAX_STORED_BATCHES * wave_pairs(data) // max_forest_size
        batches = zip(
            chunks(forests, batch_size), chunks(fit_limits, batch_size), strict=True
        )
        return _sum_confusion_counts(
            [self._scored(data, *batch, scratch) for batch in batches], scratch
        )

    def _scored(
        self,
        data: TrainingSet,
        forests: Sequence[Forest],
        fit_limits: Sequence[Mapping[int, GrowthLimits]],
        scratch: ScratchStore,
    ) -> DataFrame:
        """Train and score `forests`, returning a table in `scratch` with the confusion counts of their fits."""
        variants, scorer = _build_scorer(fit_limits)
        by_split = group_indices_by(forests, lambda forest: forest.split)
        ids_sql = array_of(
            f"IF({split.test}, {literal(forest_ids)}, array())"
            for split, forest_ids in by_split.items()
        )
        test_df = data.rows.selectExpr(
            f"explode(flatten({ids_sql})) AS forest",
            "draw AS key",
            "label AS row",
            "features",
        )
        n_rows = max(data.sizes(split)[1] for split in by_split)
        limit = self.max_broadcast_values
        node_dfs = grow_forests(data, forests, self.max_subtree_rows, scratch)
        counts_df = map_votes(
            test_df,
            n_rows,
            union_all(node_dfs),
            variants,
            data.n_classes,
            limit,
            scorer,
            CONFUSION_SCHEMA,
        )
        confusion_df = scratch.table(summed_tallies(counts_df))
        scratch.drop(*node_dfs)
        return confusion_df
