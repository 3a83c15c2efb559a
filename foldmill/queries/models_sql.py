"""DuckDB SQL equivalents of naive Bayes training and prediction."""

from foldmill.queries.inputs_sql import CLEANED_READINGS, CLEANED_SPECIMENS


def naive_bayes_sql(source_table: str) -> str:
    """Build SQL that computes naive Bayes parameters from cleaned values in long format."""
    return f"""
    SELECT variety, measure AS feature, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER (PARTITION BY measure) AS prior, avg(z) AS mean,
           var_pop(z) + 1e-9 * (SELECT max(v) FROM (SELECT var_pop(z) AS v FROM {source_table} GROUP BY measure)) AS variance
    FROM {source_table} GROUP BY variety, measure"""


CLASSIFIED_READINGS = f"""
{CLEANED_READINGS},
model AS ({naive_bayes_sql("cleaned")}),
likelihoods AS (
    SELECT reading_id, m.variety, ln(prior) - 0.5 * sum(ln(2 * pi() * variance) + (z - mean) ** 2 / variance) AS joint
    FROM cleaned_readings r JOIN model m ON r.measure = m.feature GROUP BY reading_id, m.variety, prior
),
weighted AS (SELECT *, exp(joint - max(joint) OVER (PARTITION BY reading_id)) AS weight FROM likelihoods),
posteriors AS (SELECT *, weight / sum(weight) OVER (PARTITION BY reading_id) AS posterior FROM weighted),
classified AS (
    SELECT reading_id, first(variety ORDER BY posterior DESC, variety) AS predicted_variety,
           max(posterior) AS confidence, list(posterior ORDER BY variety) AS probabilities
    FROM posteriors GROUP BY reading_id
)"""

NAIVE_BAYES_FIT = f"WITH {CLEANED_SPECIMENS} {naive_bayes_sql('cleaned')}"

CLASSIFY_INTAKE = f"WITH {CLASSIFIED_READINGS} SELECT * FROM classified"

LOT_COMPOSITION = f"""
WITH {CLASSIFIED_READINGS},
grains AS (SELECT DISTINCT ON (specimen_id) * FROM readings ORDER BY specimen_id, measured_at DESC, reading_id DESC),
mix AS (
    SELECT lot_id, predicted_variety, count(*) AS n_specimens
    FROM grains JOIN classified USING (reading_id) GROUP BY ALL
)
SELECT *, n_specimens / sum(n_specimens) OVER (PARTITION BY lot_id) AS share,
       row_number() OVER (PARTITION BY lot_id ORDER BY n_specimens DESC, predicted_variety) = 1 AS is_main
FROM mix
"""
