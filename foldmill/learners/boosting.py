"""Multiclass gradient-boosted trees with softmax probabilities, which MLlib does not support.

Boosters across all splits of a hyperparameter search share one scan per boosting round, batched to fit the limit
on stored margins. Candidates that differ only in `rounds` share one booster.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldmill.functions.arrow import MatrixFunction, list_array_to_matrix
from foldmill.functions.frames import union_all
from foldmill.functions.sequences import chunks
from foldmill.learners.base import Classifier, CompactClassifier, Learner, softmax
from foldmill.learners.bins import to_bins
from foldmill.learners.blocks import CONFUSION_SCHEMA, Block, summed_tallies, tally
from foldmill.learners.boosting_rounds import (
    SplitWork,
    Team,
    binned_rows,
    boost,
    current_margins,
    labels_of,
    with_recent_rounds,
)
from foldmill.learners.gradients import (
    MAX_BLOCK_ROWS,
    MAX_DEPTH,
    N_BINS,
    BinnedRows,
    BoosterParams,
    TreeLevel,
    unflatten_levels,
)
from foldmill.learners.training import FitSpec, Split, TrainingSet
from foldmill.sources.files import checkpointed
from foldmill.sources.scratch import ScratchStore
from foldmill.sources.store import Store

Rounds = list[list[TreeLevel]]

SHARD_ROWS = 16_000
# Margin limits: per shard for boosters that share a scan, and (approximately) per `Team`, a batch of boosters.
MAX_SHARD_MARGINS = 32_000_000
MAX_BATCH_MARGINS = 300_000
# Maximum number of margins (600 MB) a search stores at once, unless a single candidate needs more.
MAX_STORED_MARGINS = 150_000_000

# Depth comes first so that sorting groups boosters of equal depth into the same team.
_BOOSTER_PARAMS = ("max_depth", "gamma", "learning_rate", "subsample")
_LEVEL_DTYPES = (np.int64, np.int32, np.int32, np.float32)


def _staged_margins(
    features: np.ndarray, edges: np.ndarray, rounds: Rounds
) -> Iterator[np.ndarray]:
    """Yield the margins, with shape (trees, rows), before the first boosting round and after each round."""
    rows = BinnedRows(to_bins(features, edges))
    margins = np.zeros((len(rounds[0][0].tree), len(features)), np.float32)
    yield margins
    for levels in rounds:
        margins += rows.outputs(levels)
        yield margins


def _rounds_to_lists(rounds: Rounds) -> list:
    return [
        [[column.tolist() for column in level] for level in levels] for levels in rounds
    ]


def _rounds_from_lists(serialized: list) -> Rounds:
    return [
        [TreeLevel(*map(np.array, level, _LEVEL_DTYPES)) for level in levels]
        for levels in serialized
    ]


@dataclass(eq=False)
class BoostedModel(CompactClassifier):
    """An ensemble of one regression tree per class and boosting round, with split thresholds from the bin `edges`."""

    kind = "boosted"
    edges: np.ndarray
    rounds: Rounds

    def predictor(self) -> MatrixFunction:
        edges, rounds = self.edges, self.rounds

        def predict_proba(features: np.ndarray) -> np.ndarray:
            *_, margins = _staged_margins(features, edges, rounds)
            return softmax(margins.astype(np.float64)).T

        return predict_proba

    def loss_curve(self, df: DataFrame) -> DataFrame:
        """Compute `n_rows` and mean `log_loss` of labelled rows per `boosting_round`, starting at 0, in one scan."""
        edges, rounds = self.edges, self.rounds

        def compute_losses(batches):
            for batch in batches:
                label_indices = (batch["label"].to_numpy(), np.arange(len(batch)))
                loss_sums = []
                for margins in _staged_margins(
                    list_array_to_matrix(batch["features"]), edges, rounds
                ):
                    shifted = margins.astype(np.float64) - margins.max(axis=0)
                    loss_sums.append(
                        np.sum(
                            np.log(np.exp(shifted).sum(axis=0)) - shifted[label_indices]
                        )
                    )
                round_indices = np.arange(len(loss_sums), dtype=np.int32)
                yield pa.record_batch(
                    {
                        "boosting_round": round_indices,
                        "n": np.full(len(loss_sums), len(batch)),
                        "loss": loss_sums,
                    }
                )

        partial_losses_df = df.select("label", "features").mapInArrow(
            compute_losses, "boosting_round int, n long, loss double"
        )
        return partial_losses_df.groupBy("boosting_round").agg(
            F.expr("sum(n) AS n_rows"), F.expr("sum(loss) / sum(n) AS log_loss")
        )

    def to_dict(self, store: Store) -> dict:
        return {"edges": self.edges.tolist(), "rounds": _rounds_to_lists(self.rounds)}

    @classmethod
    def from_dict(cls, state: dict, store: Store) -> BoostedModel:
        return cls(np.array(state["edges"]), _rounds_from_lists(state["rounds"]))


class _FitLocation(NamedTuple):
    """Location of a fit's trees: split index, team index within the split, tree offset in the team, and round count."""

    split: int
    team: int
    first_tree: int
    n_rounds: int


def _get_booster_params(fit: FitSpec) -> tuple:
    return tuple(fit.params[name] for name in _BOOSTER_PARAMS)


def _extract_booster_levels(
    levels: Sequence[TreeLevel], first_tree: int, n_classes: int
) -> Iterator[TreeLevel]:
    """Yield one booster's tree levels from a team's boosting round, with the trees reindexed by class."""
    for level in levels:
        if (
            mask := (level.tree >= first_tree) & (level.tree < first_tree + n_classes)
        ).any():
            yield TreeLevel(
                level.tree[mask] - first_tree, *(column[mask] for column in level[1:])
            )


def _compute_confusion_counts(
    work: Sequence[SplitWork],
    seats: Mapping[int, _FitLocation],
    batches: Iterable[pa.RecordBatch],
) -> Iterator:
    for split_idx, rows, margins in current_margins(work, batches):
        for fit_idx, location in seats.items():
            if location.split == split_idx:
                team = work[split_idx].teams[location.team]
                fit_margins = margins[team.columns][
                    location.first_tree : location.first_tree + team.boosters.n_classes
                ]
                yield tally(fit_idx, labels_of(rows), fit_margins.argmax(axis=0))


@dataclass
class GradientBoosting(Learner):
    """Learner that trains `rounds` trees per class, each up to `max_depth` levels, with thresholds from 32 bins.

    Each tree is scaled by `learning_rate` and trained on a new `subsample` fraction of the rows. A split must
    reduce the loss by more than `gamma`. Each round proposes candidate splits from one shard of at most about
    `shard_rows` rows, then uses all rows to choose the splits and compute the leaf values.
    """

    name = "Gradient Boosting"
    defaults = {
        "gamma": 0.0,
        "learning_rate": 0.3,
        "max_depth": 6,
        "rounds": 100,
        "subsample": 1.0,
    }
    # Default hyperparameter search grid.
    grid = {
        "gamma": [0.0, 0.1],
        "learning_rate": [0.05, 0.1, 0.2],
        "max_depth": [3, 5, 7],
        "rounds": [50, 100],
        "subsample": [0.8, 1.0],
    }

    seed: int = 42
    shard_rows: int = SHARD_ROWS

    def __post_init__(self) -> None:
        if not 1 <= self.shard_rows <= 0.9 * MAX_BLOCK_ROWS:
            raise ValueError(f"shard_rows must lie in 1..{0.9 * MAX_BLOCK_ROWS:.0f}")

    def signature(self) -> str:
        return f"{super().signature()} shard_rows={self.shard_rows}"

    def check(self, params: Mapping[str, object]) -> None:
        super().check(params)
        if not 1 <= params["max_depth"] <= MAX_DEPTH or params["rounds"] < 1:
            raise ValueError(
                f"max_depth must lie in 1..{MAX_DEPTH} and rounds be at least 1"
            )
        if not (
            params["gamma"] >= 0
            and params["learning_rate"] > 0
            and 0 < params["subsample"] <= 1
        ):
            raise ValueError(
                "gamma must not be negative, learning_rate must be positive and subsample a share"
            )

    def fit_all(self, data: TrainingSet, fits: Sequence[FitSpec]) -> list[Classifier]:
        rounds_by_fit: dict[int, Rounds] = defaultdict(list)
        for work, locations in self._plan(data, fits):
            for _ in boost(
                data, work, [max(location.n_rounds for location in locations.values())]
            ):
                for fit_idx, location in locations.items():
                    team = work[location.split].teams[location.team]
                    for nodes in team.recent[
                        : location.n_rounds - len(rounds_by_fit[fit_idx])
                    ]:
                        levels = unflatten_levels(nodes, team.boosters.n_trees)
                        rounds_by_fit[fit_idx].append(
                            list(
                                _extract_booster_levels(
                                    levels, location.first_tree, data.n_classes
                                )
                            )
                        )
        return [
            BoostedModel(data.bin_edges(fit.split, N_BINS), rounds_by_fit[fit_idx])
            for fit_idx, fit in enumerate(fits)
        ]

    def confusions(self, data: TrainingSet, fits: Sequence[FitSpec]) -> DataFrame:
        """Compute confusion counts from running test-set margins, so a search only retains its most recent trees."""
        confusion_dfs = []
        scratch = ScratchStore(data.spark)
        for work, locations in self._plan(data, fits):
            test_df = scratch.checkpoint(binned_rows(data, work, Block.test))
            eval_rounds = {location.n_rounds for location in locations.values()}
            for completed_rounds in boost(data, work, eval_rounds):
                if completed_fits := {
                    fit_idx: location
                    for fit_idx, location in locations.items()
                    if location.n_rounds == completed_rounds
                }:
                    partial_counts_df = test_df.mapInArrow(
                        partial(_compute_confusion_counts, work, completed_fits),
                        CONFUSION_SCHEMA,
                    )
                    confusion_dfs.append(
                        checkpointed(summed_tallies(partial_counts_df))
                    )
                if completed_rounds < max(eval_rounds):
                    test_df = with_recent_rounds(test_df, work, scratch)
            scratch.drop(test_df)
        return union_all(confusion_dfs)

    def _plan(
        self, data: TrainingSet, fits: Sequence[FitSpec]
    ) -> Iterator[tuple[list[SplitWork], dict[int, _FitLocation]]]:
        """Yield the per-split work and fit locations for each batch of candidates, sized to fit the margin limits."""
        n_rows = sum(sum(data.sizes(split)) for split in {fit.split for fit in fits})
        batch_size = (
            min(
                MAX_SHARD_MARGINS // self.shard_rows,
                MAX_STORED_MARGINS // max(n_rows, 1),
            )
            // data.n_classes
        )
        for param_batch in chunks(
            sorted(set(map(_get_booster_params, fits))), batch_size
        ):
            work, locations = [], {}
            for split in dict.fromkeys(
                fit.split for fit in fits if _get_booster_params(fit) in param_batch
            ):
                split_fits = {
                    fit_idx: fit
                    for fit_idx, fit in enumerate(fits)
                    if fit.split == split and _get_booster_params(fit) in param_batch
                }
                split_work, split_locations = self._teams(
                    data, split, split_fits, len(work)
                )
                work.append(split_work)
                locations |= split_locations
            yield work, locations

    def _teams(
        self,
        data: TrainingSet,
        split: Split,
        split_fits: Mapping[int, FitSpec],
        split_idx: int,
    ) -> tuple[SplitWork, dict[int, _FitLocation]]:
        """Group a split's boosters into teams sized for the CPU cache, and return its work and fit locations."""
        n_rows, _ = data.sizes(split)
        n_shards = max(2, math.ceil(n_rows / self.shard_rows))
        team_size = MAX_BATCH_MARGINS * n_shards // (data.n_classes * n_rows)
        teams = []
        locations = {}
        for team_params in chunks(
            sorted(set(map(_get_booster_params, split_fits.values()))), team_size
        ):
            boosters = BoosterParams(
                data.n_classes,
                self.seed,
                **dict(zip(_BOOSTER_PARAMS, np.transpose(team_params), strict=True)),
            )
            team_locations = {
                fit_idx: _FitLocation(
                    split_idx,
                    len(teams),
                    team_params.index(_get_booster_params(fit)) * data.n_classes,
                    fit.params["rounds"],
                )
                for fit_idx, fit in split_fits.items()
                if _get_booster_params(fit) in team_params
            }
            tree_offset = sum(team.boosters.n_trees for team in teams)
            n_rounds = max(location.n_rounds for location in team_locations.values())
            teams.append(
                Team(
                    boosters,
                    n_rounds,
                    slice(tree_offset, tree_offset + boosters.n_trees),
                )
            )
            locations |= team_locations
        return SplitWork(split, n_shards, teams), locations
