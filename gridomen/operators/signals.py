"""Analyse log activity around outages and warnings to help tune the settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
)

from gridomen.execution import prepare_lookup_table, materialize
from gridomen.functions.numeric import denoised
from gridomen.operators import daily
from gridomen.operators.history import DEVICE_DAY_KEYS, in_lookback, join_trailing_days
from gridomen.operators.labels import is_positive
from gridomen.settings import Lookback


def compute_code_lift(
    pre_outage_days: DataFrame,
    events: DataFrame,
    level: str,
    window_days: int,
    code_features: DataFrame,
) -> DataFrame:
    """Compute each code's lift: its rate before real faults relative to externally caused outages.

    ``pre_outage_days`` holds dev_name, eval_date and target. Each row counts once per code in its
    trailing window. Rows with no codes are excluded from the totals.
    """
    device_events = events.selectExpr(f"{level} AS dev_name", "event_day", "code")
    joined = join_trailing_days(
        pre_outage_days, window_days, device_events, device_events.distinct()
    )
    observed_codes = materialize(
        joined.select(*pre_outage_days.columns, "code").distinct()
    )
    class_counts = [
        count_if(is_positive()).alias("positives"),
        count_if(~is_positive()).alias("negatives"),
    ]
    (totals,) = observed_codes.drop("code").distinct().agg(*class_counts).collect()
    class_rates = [
        try_divide(name, lit(total)) for name, total in totals.asDict().items()
    ]
    code_counts = (
        observed_codes.groupBy("code")
        .agg(*class_counts)
        .join(code_features, "code", "left")
    )
    return code_counts.select(
        "code",
        "feature",
        "positives",
        "negatives",
        try_divide(*class_rates).alias("lift"),
    )


def compute_pre_outage_profile(
    outages: DataFrame,
    activity: DataFrame,
    meter_counts: DataFrame | None,
    features: Sequence[str],
    days_back: int,
) -> DataFrame:
    """Compute feature means per target for each day from the outage to ``days_back`` days before.

    ``outages`` holds dev_name, target and the outage day as eval_date, and is read twice. Days
    without logs count as zeros.
    """
    keys = ["target", "days_before"]
    daily_activity = daily.sum_activity(activity, DEVICE_DAY_KEYS, features)
    joined = join_trailing_days(outages, days_back + 1, activity, daily_activity)
    device_totals = daily.sum_activity(joined, ["dev_name", *keys], features)
    totals = daily.sum_activity(
        daily.divide_by_meter_count(device_totals, meter_counts, features),
        keys,
        features,
    )
    day_spine = (
        outages.groupBy("target")
        .agg(count("*").alias("labels"))
        .withColumn("days_before", explode(lit(list(range(days_back + 1)))))
    )
    means = [f"coalesce(`{name}`, 0) / labels AS `{name}`" for name in features]
    return day_spine.join(totals, keys, "left").selectExpr(*keys, "labels", *means)


def compute_feature_drift(
    candidates: DataFrame,
    columns: Sequence[str],
    batch_key: str,
    training_profile: DataFrame,
) -> DataFrame:
    """Compute each feature's mean shift from training per batch, in training standard deviations."""
    batch_means = candidates.groupBy(batch_key).agg(
        count("*").alias("devices"), *(avg(name).alias(name) for name in columns)
    )
    training_stats = training_profile.selectExpr(
        "feature", "mean AS train_mean", "deviation AS train_deviation"
    )
    shift = expr("try_divide(batch_mean - train_mean, train_deviation)")
    return (
        batch_means.unpivot(
            [batch_key, "devices"], list(columns), "feature", "batch_mean"
        )
        .join(training_stats, "feature", "left")
        .select(
            batch_key,
            "feature",
            "devices",
            "batch_mean",
            "train_mean",
            "train_deviation",
        )
        .withColumn("shift", denoised(shift))
    )


def find_top_meters(
    warnings: DataFrame, relevant_events: DataFrame, level: str, lookback: Lookback
) -> DataFrame:
    """Return each warning's event and meter counts, and its top meter with its share of events."""
    keys = ["src_file", "dev_name", "eval_date"]
    daily_counts = relevant_events.groupBy(
        "src_file", col(level).alias("dev_name"), "meter", "event_day"
    ).count()
    lookback_counts = daily_counts.join(
        prepare_lookup_table(warnings.select(*keys)), keys[:2]
    ).filter(in_lookback(lookback))
    return (
        lookback_counts.groupBy(*keys, "meter")
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys)
        .agg(
            expr("sum(count) AS events"),
            expr("count(*) AS meters"),
            expr("min_by(meter, struct(-count, meter)) AS loudest_meter"),
            expr("max(count) / sum(count) AS loudest_share"),
        )
    )


def detect_supply_losses(
    loss_events: DataFrame, meter_counts: DataFrame, min_share: float
) -> DataFrame:
    """Return the days on which at least ``min_share`` of an LV's meters are in ``loss_events``."""
    daily_counts = loss_events.groupBy("lv", "event_day").agg(
        count_distinct("meter").alias("meters_hit")
    )
    return daily_counts.join(meter_counts, "lv").filter(
        col("meters_hit") >= col("meters") * min_share
    )


def exclude_registered_outages(
    loss_days: DataFrame, lv_mv_links: DataFrame, entries: DataFrame
) -> DataFrame:
    """Drop the (lv, event_day) rows with a same-day outage entry for the LV or one of its MVs.

    ``loss_days`` is read twice. ``lv_mv_links`` holds the topology's distinct (lv, mv) pairs.
    """
    join_keys = ["lv", "event_day"]
    registered_outages = entries.selectExpr(
        "substation", "outage_date AS event_day"
    ).distinct()
    candidates = loss_days.select(*join_keys)
    candidate_substations = candidates.join(
        lv_mv_links.toDF("lv", "substation"), "lv"
    ).unionByName(candidates.withColumn("substation", col("lv")))
    return loss_days.join(
        candidate_substations.join(
            registered_outages, ["substation", "event_day"], "semi"
        ),
        join_keys,
        "anti",
    )
