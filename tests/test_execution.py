"""Tests for job execution: column pruning, shuffles, join strategies and determinism under task retries."""

import re

import pytest
from pyspark import TaskContext

from foldmill.functions.arrow import FAN_IN, sum_by_key
from foldmill.learners.forest import RandomForest
from foldmill.learners.training import build_training_set
from foldmill.operators.folds import Folding
from foldmill.queries import evaluation, preparation, profiling, projections, reporting
from tests.blobs import make_blobs
from tests.helpers import assert_same_rows


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        preparation.sample_exact,
        preparation.impute_median,
        preparation.preprocess_specimens,
        profiling.outlier_rows,
        projections.lda_project,
    ],
)
def test_fitted_transforms_avoid_shuffles_and_prune_unused_columns(plan_of, job):
    plan = plan_of(job)
    assert "Exchange" not in plan and "note" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize(
    "job",
    [
        profiling.lot_outlier_report,
        evaluation.best_fold_rows,
        evaluation.roc_curves,
        evaluation.approx_class_auc,
        reporting.best_model,
        reporting.representation_gain,
    ],
)
def test_grouped_reports_avoid_python_udfs_single_partitions_and_cross_joins(
    plan_of, job
):
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan_of(job)
    )


def test_fold_metrics_pushes_down_filter_and_prunes_probability_column(plan_of):
    plan = plan_of(evaluation.fold_metrics)
    assert "GreaterThanOrEqual(label,0)" in plan and "probability" not in plan


@pytest.mark.parametrize(
    "job", [evaluation.label_decode, evaluation.fold_log_loss, preparation.label_encode]
)
def test_joins_on_skewed_keys_use_broadcast_hash_join(plan_of, job):
    plan = plan_of(job)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sum_by_key_merges_partial_sums_when_partitions_exceed_fan_in(spark):
    def to_key_value_pairs(batches):
        return (
            (number % 2, [number, 1])
            for batch in batches
            for number in batch["id"].to_pylist()
        )

    sums = sum_by_key(
        spark.range(0, 100, numPartitions=FAN_IN + 1),
        FAN_IN + 1,
        to_key_value_pairs,
        int,
    )
    assert {key: totals.tolist() for key, totals in sums.items()} == {
        0: [2450, 50],
        1: [2500, 50],
    }


def test_random_forest_is_deterministic_under_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().partitionId() == 0
            and TaskContext.get().attemptNumber() == 0
        ):
            raise RuntimeError("made to fail")

    data = build_training_set(make_blobs(spark), ["id"], Folding(3, 0))
    baseline = RandomForest().fit(data, trees=3, max_depth=4)
    data.rows = data.rows.mapInArrow(fail_first_attempt, data.rows.schema)
    assert_same_rows(
        RandomForest().fit(data, trees=3, max_depth=4).nodes.toArrow(),
        baseline.nodes.toArrow(),
        0,
    )
