"""Tests for fallback query plans when tables are too large to broadcast, and for disallowed plan operators."""

import re
from types import SimpleNamespace

import pytest

from gridomen import SettingsError, execution
from gridomen.operators import history, topology
from gridomen.plans import features, sql
from gridomen.plans.catalog import JOBS
from gridomen.settings import DEFAULTS
from tests.support import assert_same_rows, connect_duckdb, sample_folder


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_without_broadcasts(spark, monkeypatch, set_conf):
    """Disable broadcast joins and capture the physical plan of each checkpointed DataFrame."""
    df_class = type(spark.range(1))
    plans = []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(execution, "BROADCAST_BYTES", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    return plans


@pytest.mark.parametrize(
    "name",
    [
        "build_topology",
        "topology_for_labels",
        "switching_groups",
        "event_code_lift",
        "pre_outage_profile",
        "scoring_coverage",
        "threshold_sweep",
    ],
)
def test_shuffle_join_fallback_matches_reference_sql(
    spark, odd_grid, plans_without_broadcasts, name
):
    result_df = JOBS[name](spark, odd_grid)
    assert_same_rows(
        result_df,
        connect_duckdb(odd_grid).sql(sql.load_statement(name)).to_arrow_table(),
    )
    for plan in [*plans_without_broadcasts, get_executed_plan(result_df)]:
        assert not re.search("Broadcast|Cartesian|EvalPython|InPandas", plan)
        assert not re.search(r"Window .*\n.*Sort .*\n.*SinglePartition", plan)


def test_skewed_lv_partition_is_split_in_shuffle_join(
    spark, plans_without_broadcasts, set_conf
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS meter",
        "if(id % 3 = 0, 'pool', string(id % 999)) AS lv",
        "'P' AS mv",
    )
    counts_df = topology.with_meter_counts(skewed_df)
    assert max(counts_df.toArrow()["meters_on_lv"].to_pylist()) == 30_000
    assert re.search(r"SortMergeJoin\(skew=true\) \[lv", get_executed_plan(counts_df))


def test_scoring_works_with_aqe_and_ansi_disabled(spark, odd_grid, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.ansi.enabled", "false")
    expected = (
        connect_duckdb(odd_grid).sql(sql.load_statement("score_once")).to_arrow_table()
    )
    assert_same_rows(JOBS["score_once"](spark, odd_grid), expected)


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_BYTES", 10_000)
    for width, strategy in ((10, "BroadcastHashJoin"), (5_000, "SortMergeJoin")):
        lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        assert strategy in get_executed_plan(
            spark.range(100).join(execution.prepare_lookup_table(lookup_df), "id")
        )


def test_daily_counts_prune_columns_and_scan_parse_and_shuffle_once(spark):
    plan = get_executed_plan(
        features.daily_event_counts(spark, sample_folder("sf0.001"))
    )
    assert (plan.count("FileScan"), plan.count("RLIKE"), plan.count("Exchange")) == (
        1,
        1,
        1,
    )
    assert (
        "struct<src_file:string,meter:string,lv:string,ts:string,code:string>" in plan
    )


def test_rolling_sum_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(history, "COPIES_PER_TASK", 2_000)
    for num_devices in 200, 600:
        activity_df = spark.range(num_devices * 20).selectExpr(
            "string(id DIV 20) AS dev_name",
            "date_from_unix_date(int(id % 20 * 7)) AS event_day",
            *(f"1 AS {name}" for name in DEFAULTS.features),
        )
        partition_ids_df = history.daily_lookback_sums(
            activity_df, DEFAULTS
        ).selectExpr("spark_partition_id() AS task")
        partition_sizes = [
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        ]
        assert (
            sum(partition_sizes) == num_devices * 19 * 7
            and max(partition_sizes) < 4_000
        )


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(conf):
        recorded_dirs = []
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=recorded_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context), recorded_dirs

    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        execution.shared_folder(make_fake_session({})[0])
    session, recorded_dirs = make_fake_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [execution.shared_folder(session)] == recorded_dirs == ["hdfs:///shared"]


def test_weekly_features_use_one_full_scan_with_stored_topology(
    spark, tmp_path, set_conf, request
):
    input_dir = sample_folder("sf0.001")
    JOBS["build_topology"](spark, input_dir, str(tmp_path))
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    plans = request.getfixturevalue("plans_without_broadcasts")
    features.history_features(spark, input_dir, str(tmp_path))
    pushed_filters = re.findall(
        r"FileScan.*meter_log.*PushedFilters: (.*)", "".join(plans)
    )
    assert sorted(
        "GreaterThanOrEqual(ts,2019-07-" in filters for filters in pushed_filters
    ) == [False, True]
