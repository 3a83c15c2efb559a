"""DuckDB SQL equivalents of the reporting jobs."""

from foldmill.queries.evaluation_sql import FOLD_MOMENTS

# Filter NaN explicitly: Parquet statistics ignore it, and DuckDB skips range checks that the statistics satisfy.
SUCCESSFUL_FOLDS = """
counted AS (
    FROM (
        SELECT DISTINCT ON (run_id, representation, classifier, fold) * FROM fold_scores
        ORDER BY run_id, representation, classifier, fold, attempt DESC
    )
    WHERE accuracy BETWEEN 0 AND 1 AND weighted_precision BETWEEN 0 AND 1
      AND weighted_recall BETWEEN 0 AND 1 AND weighted_f1 BETWEEN 0 AND 1
      AND NOT isnan(accuracy + weighted_precision + weighted_recall + weighted_f1)
)"""

_RESULTS = f"""
{SUCCESSFUL_FOLDS},
unrounded AS (
    SELECT run_id, representation, classifier, {FOLD_MOMENTS}, count(*)::INT AS num_folds,
           first(fold ORDER BY weighted_f1 DESC, fold) AS best_fold, max(weighted_f1) AS best_fold_f1
    FROM counted GROUP BY ALL
),
results AS (
    SELECT run_id, representation, classifier, round_even(COLUMNS('_mean$|_std$') * 1e4, 0) / 1e4,
           num_folds, best_fold, round_even(best_fold_f1 * 1e4, 0) / 1e4 AS best_fold_f1
    FROM unrounded
)"""

_COMPARISON_CELLS = ", ".join(
    f"max({metric}_mean) FILTER (representation = '{name}') AS {metric}_{name.lower()}"
    for metric in ("accuracy", "f1")
    for name in ("LDA", "PCA", "Raw")
)

PUBLISH_RESULTS_SUMMARY = f"WITH {_RESULTS} SELECT * FROM results"

PUBLISH_COMPARISON_TABLE = f"""
WITH {_RESULTS}
SELECT run_id, classifier, {_COMPARISON_CELLS} FROM results WHERE representation IN ('LDA', 'PCA', 'Raw') GROUP BY ALL
"""

BEST_MODEL = f"""
WITH {_RESULTS}
SELECT DISTINCT ON (run_id) run_id, representation, classifier, f1_mean, f1_std, accuracy_mean, accuracy_std
FROM results
ORDER BY run_id, f1_mean DESC, list_position(['Raw', 'PCA', 'LDA'], representation) NULLS LAST, representation,
         list_position(
             ['Logistic Regression', 'Decision Tree', 'Random Forest', 'Gradient Boosting', 'Naive Bayes'], classifier
         ) NULLS LAST,
         classifier
"""

METRIC_PIVOT = """
WITH cells AS (FROM fold_scores WHERE representation IN ('LDA', 'PCA', 'Raw')),
conflicts AS (
    SELECT run_id FROM cells GROUP BY run_id, representation, classifier, fold HAVING count(DISTINCT attempt) > 1
),
listed AS (
    SELECT *, unnest(['accuracy', 'weighted_f1']) AS metric, unnest([accuracy, weighted_f1]) AS value
    FROM cells ANTI JOIN conflicts USING (run_id)
)
SELECT run_id, classifier, fold, metric,
       max(value) FILTER (representation = 'LDA' AND value BETWEEN 0 AND 1) AS lda,
       max(value) FILTER (representation = 'PCA' AND value BETWEEN 0 AND 1) AS pca,
       max(value) FILTER (representation = 'Raw' AND value BETWEEN 0 AND 1) AS raw
FROM listed GROUP BY ALL
"""

REPRESENTATION_GAIN = f"""
WITH {SUCCESSFUL_FOLDS},
pairs AS (
    SELECT other.representation, classifier, other.weighted_f1 - raw.weighted_f1 AS gain
    FROM counted other JOIN counted raw USING (run_id, classifier, fold)
    WHERE other.representation IN ('PCA', 'LDA') AND raw.representation = 'Raw'
)
SELECT representation, classifier, count(*) AS n_pairs, avg(gain) AS mean_gain, stddev_samp(gain) AS std_gain,
       count(*) FILTER (gain > 0) AS wins, count(*) FILTER (gain = 0) AS ties, count(*) FILTER (gain < 0) AS losses
FROM pairs GROUP BY ALL
"""

BEST_PARAMS_FREQUENCY = f"""
WITH {SUCCESSFUL_FOLDS},
entries AS (
    SELECT DISTINCT run_id, representation, classifier, fold, weighted_f1, entry.name AS parameter, entry.setting
    FROM (SELECT *, unnest(best_params) AS entry FROM counted)
    WHERE entry.name IS NOT NULL AND entry.setting IS NOT NULL
)
SELECT representation, classifier, parameter, setting, count(*) AS n_folds,
       count(*) / sum(count(*)) OVER (PARTITION BY representation, classifier, parameter) AS share,
       avg(weighted_f1) AS f1_mean
FROM entries GROUP BY representation, classifier, parameter, setting
"""
