"""DuckDB reference queries for the evaluation jobs."""

_MODEL_KEYS = "study_id, representation, classifier"
_FOLD_KEYS = f"{_MODEL_KEYS}, fold"


def _class_metrics_sql(group_keys: str) -> str:
    return f"""
    SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
           coalesce(n_correct / nullif(support, 0), 0) AS class_recall,
           coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS class_f1
    FROM (
        SELECT {group_keys}, class_id, count(*) FILTER (label = class_id) AS support,
               count(*) FILTER (prediction = class_id) AS n_predicted,
               count(*) FILTER (label = prediction) AS n_correct
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class_id FROM counted) GROUP BY ALL
    )"""


def _auc_sql(group_keys: str, scores_table: str = "scores") -> str:
    """Build SQL that computes AUC from the positives' mean ranks (Mann-Whitney U), without building a ROC curve."""
    return f"""
    SELECT {group_keys}, class_id, count(*) FILTER (is_positive = 1) AS positives,
           count(*) FILTER (is_positive = 0) AS negatives,
           (sum(is_positive * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, (rank() OVER curve + count(*) OVER curve) / 2 AS mean_rank
        FROM {scores_table} WINDOW curve AS (PARTITION BY {group_keys}, class_id ORDER BY score)
    ) GROUP BY {group_keys}, class_id"""


SCORED_FOLDS = f"""
counted AS (SELECT DISTINCT * EXCLUDE (probability) FROM heldout_predictions WHERE label >= 0 AND prediction >= 0),
folds AS (
    SELECT {_FOLD_KEYS}, sum(support)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
           sum(support * class_precision) / n_rows AS weighted_precision,
           sum(support * class_recall) / n_rows AS weighted_recall, sum(support * class_f1) / n_rows AS weighted_f1
    FROM ({_class_metrics_sql(_FOLD_KEYS)}) GROUP BY {_FOLD_KEYS}
),
best AS (
    SELECT DISTINCT ON ({_MODEL_KEYS}) {_FOLD_KEYS}, weighted_f1 AS fold_f1
    FROM (FROM folds QUALIFY weighted_f1 >= max(weighted_f1) OVER (PARTITION BY {_MODEL_KEYS}) - 1e-12)
    ORDER BY {_FOLD_KEYS}
)"""

_VALID_SCORES = f"""
repaired AS (
    SELECT *, CASE WHEN n_classes = 2 AND len(probability) = 1 THEN [1 - probability[1], probability[1]]
                   WHEN n_classes = 2 THEN probability[:2] ELSE probability END AS entries
    FROM (SELECT DISTINCT ON ({_MODEL_KEYS}, row_id) * FROM heldout_predictions) LEFT JOIN studies USING (study_id)
),
checked AS (
    SELECT *, CASE WHEN n_classes IS NULL THEN 'unknown_study'
                   WHEN label IS NULL OR label NOT BETWEEN 0 AND n_classes - 1 THEN 'bad_label'
                   WHEN coalesce(len(entries), 0) = 0 THEN 'no_scores'
                   WHEN len(entries) != n_classes THEN 'bad_width'
                   WHEN len([p FOR p IN entries IF p BETWEEN 0 AND 1]) < n_classes THEN 'bad_value'
                   WHEN len(probability) != n_classes THEN 'adjusted'
                   ELSE 'ok' END AS status
    FROM repaired
),
valid AS (FROM checked WHERE status IN ('ok', 'adjusted')),
scores AS (
    SELECT {_MODEL_KEYS}, row_id, class_id, fold, (label = class_id)::INT AS is_positive, entries[class_id + 1] AS score
    FROM (SELECT *, unnest(range(n_classes))::INT AS class_id FROM valid)
)"""

FOLD_MOMENTS = """
    avg(weighted_f1) AS f1_mean, stddev_samp(weighted_f1) AS f1_std,
    avg(accuracy) AS accuracy_mean, stddev_samp(accuracy) AS accuracy_std,
    avg(weighted_precision) AS precision_mean, stddev_samp(weighted_precision) AS precision_std,
    avg(weighted_recall) AS recall_mean, stddev_samp(weighted_recall) AS recall_std"""

FOLD_METRICS = f"WITH {SCORED_FOLDS} SELECT * FROM folds"

CLASS_REPORT = f"WITH {SCORED_FOLDS} {_class_metrics_sql(_MODEL_KEYS)}"

CONFUSION_MATRIX = f"""
WITH {SCORED_FOLDS}
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY {_MODEL_KEYS}, label) AS share_of_label
FROM (SELECT {_MODEL_KEYS}, label, prediction, count(*) AS n_rows FROM counted GROUP BY ALL)
"""

SUMMARIZE_PREDICTIONS = f"""
WITH {SCORED_FOLDS}
SELECT {_MODEL_KEYS}, {FOLD_MOMENTS}, count(*)::INT AS num_folds, best.fold AS best_fold, fold_f1 AS best_fold_f1
FROM folds JOIN best USING ({_MODEL_KEYS}) GROUP BY ALL
"""

BEST_FOLD_ROWS = f"""
WITH {SCORED_FOLDS}
SELECT {_MODEL_KEYS}, row_id, fold, label, prediction, fold_f1 FROM counted JOIN best USING ({_FOLD_KEYS})
"""

LABEL_DECODE = f"""
WITH named AS (
    SELECT DISTINCT ON ({_MODEL_KEYS}, row_id) *, IF(len(class_names) = n_classes, class_names, NULL) AS names
    FROM heldout_predictions LEFT JOIN studies USING (study_id)
)
SELECT {_MODEL_KEYS}, row_id,
       coalesce(IF(label >= 0, names[label + 1], NULL), label::VARCHAR) AS label_name,
       coalesce(IF(prediction >= 0, names[prediction + 1], NULL), prediction::VARCHAR) AS prediction_name
FROM named
"""

VALIDATE_PROBABILITIES = f"""
WITH {_VALID_SCORES}
SELECT {_MODEL_KEYS}, row_id, status, IF(status IN ('ok', 'adjusted'), entries, NULL) AS probability FROM checked
"""

ONE_VS_REST_SCORES = f"WITH {_VALID_SCORES} SELECT * FROM scores"

FOLD_LOG_LOSS = f"""
WITH {_VALID_SCORES}
SELECT {_FOLD_KEYS}, count(*) AS n_rows, avg(-ln(greatest(score, 1e-16))) AS log_loss
FROM scores WHERE is_positive = 1 GROUP BY ALL
"""

ROC_CURVES = f"""
WITH {_VALID_SCORES},
curves AS (FROM ({_auc_sql(_MODEL_KEYS)}) WHERE auc IS NOT NULL),
points AS (
    SELECT DISTINCT {_MODEL_KEYS}, class_id, (sum(is_positive) OVER curve)::BIGINT AS true_positives,
           (sum(1 - is_positive) OVER curve)::BIGINT AS false_positives, score AS threshold
    FROM scores WINDOW curve AS (PARTITION BY {_MODEL_KEYS}, class_id ORDER BY score DESC)
    UNION ALL SELECT {_MODEL_KEYS}, class_id, 0, 0, NULL FROM curves
)
SELECT points.*, true_positives / positives AS tpr, false_positives / negatives AS fpr
FROM points JOIN curves USING ({_MODEL_KEYS}, class_id)
"""

CLASS_AUC = f"WITH {_VALID_SCORES} {_auc_sql(_FOLD_KEYS)}"

MACRO_AUC = f"""
WITH {_VALID_SCORES}
SELECT {_MODEL_KEYS}, sum(positives)::BIGINT AS n_rows, count(auc)::INT AS n_defined, avg(auc) AS macro_auc
FROM ({_auc_sql(_MODEL_KEYS)}) GROUP BY ALL
"""

BEST_FOLD_ROC_REPORT = f"""
WITH {SCORED_FOLDS}, {_VALID_SCORES},
classes AS (SELECT *, unnest(range(n_classes))::INT AS class_id FROM best JOIN studies USING (study_id))
SELECT {_MODEL_KEYS}, class_id,
       coalesce(IF(len(class_names) = n_classes, class_names[class_id + 1], NULL), class_id::VARCHAR) AS class_name,
       fold AS best_fold, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc,
       avg(auc) OVER (PARTITION BY {_MODEL_KEYS}) AS macro_auc
FROM classes LEFT JOIN ({_auc_sql(_FOLD_KEYS)}) USING ({_FOLD_KEYS}, class_id)
"""

BEST_FOLD_ROC_CURVES = f"""
WITH {_VALID_SCORES},
curves AS (FROM ({BEST_FOLD_ROC_REPORT}) WHERE auc IS NOT NULL),
points AS (
    SELECT DISTINCT {_MODEL_KEYS}, class_id, fold AS best_fold, (sum(is_positive) OVER curve)::BIGINT AS true_positives,
           (sum(1 - is_positive) OVER curve)::BIGINT AS false_positives, score AS threshold
    FROM scores WINDOW curve AS (PARTITION BY {_FOLD_KEYS}, class_id ORDER BY score DESC)
    UNION ALL SELECT {_MODEL_KEYS}, class_id, best_fold, 0, 0, NULL FROM curves
)
SELECT {_MODEL_KEYS}, class_id, class_name, best_fold, true_positives, false_positives, threshold,
       true_positives / positives AS tpr, false_positives / negatives AS fpr
FROM points JOIN curves USING ({_MODEL_KEYS}, class_id, best_fold)
"""

ROC_COVERAGE_REPORT = f"""
WITH {SCORED_FOLDS}, {_VALID_SCORES},
marked AS (
    SELECT checked.*, best.fold AS best_fold, checked.fold = best.fold AS in_best,
           in_best AND status IN ('ok', 'adjusted') AS is_accepted
    FROM checked LEFT JOIN best USING ({_MODEL_KEYS})
)
SELECT {_MODEL_KEYS}, best_fold, count(*) FILTER (in_best) AS n_rows, count(*) FILTER (is_accepted) AS n_accepted,
       coalesce(nullif(count(DISTINCT label) FILTER (is_accepted), 1), 0)::INT AS n_curves,
       CASE WHEN best_fold IS NULL THEN 'no_best_fold'
            WHEN n_classes IS NULL THEN 'unknown_study'
            WHEN count(*) FILTER (in_best AND len(probability) > 0) = 0 THEN 'no_probabilities'
            WHEN n_accepted = 0 THEN 'all_rejected'
            WHEN n_curves < n_classes THEN 'missing_classes'
            ELSE 'ok' END AS status
FROM marked GROUP BY {_MODEL_KEYS}, best_fold, n_classes
"""
