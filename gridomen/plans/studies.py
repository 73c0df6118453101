"""Analysis jobs that evaluate features and warnings against actual outages to tune the settings."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat_ws,
    count_distinct,
    inline,
    lit,
    transform,
)

from gridomen.execution import run_concurrently, prepare_lookup_table, materialize
from gridomen.functions.numeric import denoised
from gridomen.functions.text import clean_name
from gridomen.functions.times import to_utc_date
from gridomen.operators import (
    daily,
    evaluation,
    history,
    labels,
    scaling,
    signals,
    topology,
)
from gridomen.operators.cascade import Rescoring
from gridomen.plans.run import Data, Run
from gridomen.settings import DEFAULTS, Settings


def event_code_lift(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each event code's lift before real faults versus thefts, for feature selection."""
    run = Run(spark, data, settings)
    level = run.substation_level
    pre_outage_days_df = labels.get_pre_outage_days(run.labels, level, "target")
    return signals.compute_code_lift(
        pre_outage_days_df, run.events, level, settings.lookback.period, run.event_codes
    )


def pre_outage_profile(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS, days_back: int = 14
) -> DataFrame:
    """Compute mean daily activity before outages, to tune the lookback and spot target leakage."""
    run = Run(spark, data, settings)
    outages_df = run.labels.filter(f"on_{run.substation_level}").selectExpr(
        "substation AS dev_name", "outage_date AS eval_date", "target"
    )
    return signals.compute_pre_outage_profile(
        materialize(outages_df), run.activity, run.meters, settings.features, days_back
    )


def feature_drift(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each file's feature drift from the training data, which rescaling would mask."""
    run = Run(spark, data, settings)
    features_df = run.history
    feature_cols = settings.feature_columns
    candidates_df, training_profile = run_concurrently(
        spark,
        lambda: run.scorable(features_df).rows,
        lambda: scaling.profile_features(run.examples, feature_cols, settings.scaling),
    )
    return signals.compute_feature_drift(
        candidates_df, feature_cols, "src_file", training_profile
    )


def backtest_predictions(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each file's warnings against the faults in the following week."""
    run = Run(spark, data, settings)
    outcomes_df, classified_df = run_concurrently(
        spark,
        lambda: run.file_rescoring.outcomes(settings.cascade.thresholds),
        lambda: run.classified,
    )
    labeled_df = evaluation.with_failures(outcomes_df, classified_df)
    return evaluation.warning_quality(labeled_df, ["src_file", "eval_date"])


def backtest_averaging(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the four averaging methods by backtesting the warnings under each.

    Three of them share the same weekly counts and differ only in the denominator. All four are
    rescored together, as separate batches.
    """
    run = Run(spark, data, replace(settings, averaging="none"))
    level = run.substation_level
    feature_cols = settings.feature_columns
    counts_df, per_active_meter_df, period_meters_df, topology_meters_df = (
        run_concurrently(
            spark,
            lambda: run.history,
            lambda: Run(
                spark, data, replace(settings, averaging="active_meters")
            ).history,
            lambda: daily.period_meter_counts(run.events, level),
            lambda: topology.get_meter_counts(run.substations, level),
        )
    )
    features_by_method = {
        "none": counts_df,
        "active_meters": per_active_meter_df,
        "period_meters": daily.divide_by_meter_count(
            counts_df, period_meters_df, feature_cols
        ),
        "topology": history.drop_inactive_rows(
            daily.divide_by_meter_count(counts_df, topology_meters_df, feature_cols),
            feature_cols,
        ),
    }
    tagged_dfs = (
        df.withColumn("averaging", lit(method))
        for method, df in features_by_method.items()
    )
    trial_key = concat_ws("/", "averaging", "src_file")
    trials_df = reduce(DataFrame.unionByName, tagged_dfs).withColumn("trial", trial_key)
    outcomes_df = run.rescoring(trials_df, run.given_model, "trial").outcomes(
        settings.cascade.thresholds
    )
    labeled_df = evaluation.with_failures(outcomes_df, run.classified)
    return evaluation.warning_quality(labeled_df, ["averaging"])


def threshold_sweep(
    spark: SparkSession,
    data: Data,
    settings: Settings = DEFAULTS,
    percents: range = range(50, 100),
) -> DataFrame:
    """Compute the warning count and hit rate at each threshold."""
    run = Run(spark, data, settings)
    scored_df, classified_df = run_concurrently(
        spark, lambda: run.file_rescoring.once(), lambda: run.classified
    )
    return evaluation.threshold_sweep(
        evaluation.with_failures(scored_df, classified_df), percents
    )


def warning_lead_times(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS, weeks: int = 4
) -> DataFrame:
    """Report whether weekly scoring would have predicted each real fault, and the lead time."""
    run = Run(spark, data, settings)
    weekly_features_df = run.active_features(
        lambda: history.weekly_lookback_sums(run.activity, settings)
    )
    rescoring = run.rescoring(weekly_features_df, run.given_model, batch="eval_date")
    faults_df = run.labels.filter(
        col(f"on_{run.substation_level}") & labels.is_positive()
    )
    return evaluation.lead_times(
        faults_df, rescoring.survivors(settings.cascade.thresholds), weeks
    )


def warning_sources(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the meters contributing to each warning, since a single faulty meter can trigger one."""
    run = Run(spark, data, settings)
    warnings_df = run.file_rescoring.survivors(settings.cascade.thresholds)
    relevant_events_df = run.over(run.recent_log).events.join(
        run.event_codes, "code", "semi"
    )
    return signals.find_top_meters(
        warnings_df, relevant_events_df, settings.level, settings.lookback
    )


def explain_warnings(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explain why each substation was flagged, as per-feature contributions to its log-odds.

    Contributions are computed for the first round, which scores the whole file, using that file's
    average device as the baseline.
    """
    run = Run(spark, data, settings)
    feature_cols = settings.feature_columns
    candidates = run.scorable(run.history)
    warnings_df = Rescoring(candidates, run.given_model, settings.scaling).survivors(
        settings.cascade.thresholds
    )
    scaled_df = scaling.BatchScaler(feature_cols, settings.scaling).transform(
        candidates
    )
    explained_df = run.given_model.explain_scaled(
        scaled_df.join(warnings_df, ["src_file", "dev_name"], "semi"), feature_cols
    )
    feature_structs = arrays_zip(
        lit(feature_cols).alias("feature"),
        array(*feature_cols).cast("array<double>").alias("raw_value"),
        col(scaling.SCALED).alias("scaled_value"),
        transform("contributions", denoised).alias("contribution"),
    )
    return explained_df.select(
        "src_file", "dev_name", "baseline", inline(feature_structs)
    ).select(
        "src_file",
        "dev_name",
        "feature",
        "raw_value",
        "scaled_value",
        "baseline",
        "contribution",
    )


def unregistered_outages(
    spark: SparkSession,
    data: Data,
    settings: Settings = DEFAULTS,
    supply_feature: str = "power_cycle",
    min_share: float = 0.5,
    min_meters: int = 1,
    label_period_only: bool = False,
) -> DataFrame:
    """Find days when many of an LV's meters lost or regained supply with no registered outage.

    These are likely outages that are missing from the training data, and a backtest counts warnings
    for them as false positives. ``min_share`` is relative to the distinct meters mapped to the LV in
    any file. Use ``min_meters`` to exclude LVs too small to be conclusive, and ``label_period_only``
    to exclude days that training would not use.
    """
    run = Run(spark, data, replace(settings, level="lv", features=(supply_feature,)))
    placements_df = materialize(run.placements)
    meter_counts_df = placements_df.groupBy("lv").agg(
        count_distinct("meter").alias("meters")
    )
    supply_events_df = run.over(run.log.join(run.event_codes, "code", "semi")).events
    if label_period_only:
        day, rules = col("event_day"), settings.labels
        supply_events_df = supply_events_df.filter(
            (day > to_utc_date(lit(rules.after)))
            & (day < to_utc_date(lit(rules.before)))
        )
    loss_days_df = signals.detect_supply_losses(
        supply_events_df, prepare_lookup_table(meter_counts_df), min_share
    ).filter(col("meters_hit") >= min_meters)
    lv_to_mv_df = prepare_lookup_table(
        topology.filter_complete_placements(placements_df).select("lv", "mv").distinct()
    )
    registered_df = run.outages.select(
        clean_name("substation"), to_utc_date("outage_ts")
    ).toDF(*labels.OUTAGE_DAY_KEYS)
    return signals.exclude_registered_outages(
        materialize(loss_days_df), lv_to_mv_df, registered_df
    )
