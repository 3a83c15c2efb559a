"""Profile the raw specimens before preprocessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldmill.functions.frames import create_local_df
from foldmill.operators import distributions, profile
from foldmill.operators.cleaning import Cleaner, ColumnRule, compute_rule_stats
from foldmill.operators.encoding import build_class_dictionary
from foldmill.operators.quartiles import column_quartiles, group_outlier_report
from foldmill.plans.preprocessing import Layout
from foldmill.queries.inputs import SHAPE_FEATURES, SPECIMEN_KEYS, specimens
from foldmill.sources.lab import MEASURES, SHAPE_MEASURES, TARGET, TEXT_FEATURES


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table's shape and each column's data type, kind and non-missing count."""
    return profile.table_profile(specimens(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five specimens with the lowest IDs as a deterministic preview."""
    return profile.preview(specimens(spark, data_dir), SPECIMEN_KEYS)


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the specimen keys and the numeric feature columns inferred from the schema."""
    df = specimens(spark, data_dir)
    roles = Layout.infer(df, SPECIMEN_KEYS, TARGET, ignore=["lot_id"])
    return df.select(*roles.keys, *roles.measures)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each feature and the label to help decide what can be imputed."""
    return profile.missing_values(
        specimens(spark, data_dir), [*MEASURES, *TEXT_FEATURES, TARGET]
    )


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each measure's non-missing values."""
    return profile.column_moments(specimens(spark, data_dir), MEASURES)


def class_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the varieties in sorted order with row counts to reveal class imbalance and misspellings."""
    return build_class_dictionary(specimens(spark, data_dir), TARGET)


def class_histogram(spark: SparkSession, data_dir: str, n_bins: int = 50) -> DataFrame:
    """Compute per-variety histograms of each raw shape measure on shared bins to show class separation."""
    return distributions.class_histogram(
        SHAPE_FEATURES.labelled(specimens(spark, data_dir)),
        SHAPE_MEASURES,
        TARGET,
        n_bins,
    )


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's exact quartiles and IQR fences, and count values strictly outside the fences."""
    df = specimens(spark, data_dir)
    quartiles = column_quartiles(df, MEASURES)
    rules = compute_rule_stats(
        df, [ColumnRule(name).clipped_to(stats) for name, stats in quartiles.items()]
    )
    rows = [
        (
            rule.name,
            stats.n_present,
            stats.q1,
            stats.q3,
            stats.iqr,
            *stats.fences,
            rule.n_below,
            rule.n_above,
        )
        for rule, stats in zip(rules, quartiles.values(), strict=True)
    ]
    bounds_schema = (
        "q1 double, q3 double, iqr double, lower_fence double, upper_fence double"
    )
    return create_local_df(
        spark,
        rows,
        f"measure string, n long, {bounds_schema}, n_below long, n_above long",
    )


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and IQR fences with a rank error below 0.1% to reduce scans of a large table."""
    quartiles = column_quartiles(specimens(spark, data_dir), MEASURES, exact=False)
    rows = [
        (name, stats.n_present, stats.q1, stats.median, stats.q3, *stats.fences)
        for name, stats in quartiles.items()
    ]
    bounds_schema = (
        "q1 double, median double, q3 double, lower_fence double, upper_fence double"
    )
    return create_local_df(spark, rows, f"measure string, n long, {bounds_schema}")


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value outside its measure's IQR fences, with its specimen key for inspection."""
    df = specimens(spark, data_dir)
    return Cleaner(MEASURES, clip=True).fit(df).outliers(df, SPECIMEN_KEYS)


def lot_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles and outlier counts per lot and shape measure, regardless of lot size."""
    return group_outlier_report(specimens(spark, data_dir), ["lot_id"], SHAPE_MEASURES)
