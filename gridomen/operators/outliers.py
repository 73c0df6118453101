"""Detect devices whose unusually low or high activity would distort their batch's scaling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, percentile_approx, when

from gridomen.execution import materialize
from gridomen.functions.numeric import TOLERANCE, row_total
from gridomen.operators.batches import Batches
from gridomen.settings import Settings

SCORED = "scored"
TOO_QUIET = "too_quiet"
TOO_BUSY = "too_busy"


def flag_activity_outliers(history: Batches, settings: Settings) -> DataFrame:
    """Add each row's ``total``, its batch's ``median_total`` and ``mean_total``, and a ``status``.

    A row is ``too_quiet`` if its total is below the median divided by the outlier factor, and
    ``too_busy`` if it is above the mean multiplied by that factor.
    """
    total = row_total(settings.feature_columns)
    with_stats = history.with_summary(history.centres(total)).select(
        *history.rows.columns,
        total.alias("total"),
        col("median").alias("median_total"),
        col("mean").alias("mean_total"),
    )
    return with_stats.withColumn(
        "status", _outlier_status(col("total"), settings.outlier_factor)
    )


def trim_outliers(history: Batches, settings: Settings) -> DataFrame:
    """Return the rows of ``flag_activity_outliers`` that lie within their batch's bounds."""
    return (
        flag_activity_outliers(history, settings)
        .filter(col("status") == SCORED)
        .drop("status")
    )


def scorable(history: Batches, settings: Settings) -> Batches:
    """Return the batches with outliers removed."""
    inliers = trim_outliers(history, settings).select(*history.rows.columns)
    return history.narrowed(materialize(inliers))


def compute_batch_statistics(history: Batches, settings: Settings) -> DataFrame:
    """Compute each batch's exact median and mean total and its row count per status."""
    statuses = (SCORED, TOO_QUIET, TOO_BUSY)
    return (
        flag_activity_outliers(history, settings)
        .groupBy(history.key, "eval_date", "median_total", "mean_total")
        .agg(*(count_if(col("status") == status).alias(status) for status in statuses))
    )


def compute_approximate_bounds(history: Batches, settings: Settings) -> DataFrame:
    """Compute each batch's bounds using an approximate median, with an exact count of inliers."""
    total = row_total(settings.feature_columns).cast("double")
    factor = settings.outlier_factor
    batch_stats = history.rows.groupBy(history.key).agg(
        avg(total).alias("mean_total"),
        percentile_approx(total, 0.5).alias("median_total"),
    )
    inlier_count = count_if(_outlier_status(total, factor) == SCORED)
    batch_counts = (
        history.with_summary(batch_stats)
        .groupBy(*batch_stats.columns)
        .agg(count("*").alias("devices"), inlier_count.alias("kept"))
    )
    lower, upper = _outlier_bounds(factor)
    return batch_counts.select(
        history.key,
        "devices",
        "mean_total",
        upper.alias("upper_bound"),
        "median_total",
        lower.alias("lower_bound"),
        "kept",
    )


def _outlier_bounds(factor: float) -> tuple[Column, Column]:
    return col("median_total") / factor, col("mean_total") * factor


def _outlier_status(total: Column, factor: float) -> Column:
    lower, upper = _outlier_bounds(factor)
    return (
        when(total < lower - TOLERANCE, TOO_QUIET)
        .when(total > upper + TOLERANCE, TOO_BUSY)
        .otherwise(SCORED)
    )
