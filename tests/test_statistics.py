"""Tests for medians, outlier removal, feature scaling and ranking."""

import random
import statistics
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from gridomen import InputError, Settings
from gridomen.execution import create_local_df
from gridomen.operators import outliers, scaling
from gridomen.operators.batches import Batches
from gridomen.settings import Scaling
from tests.support import rows_of


def make_batches(spark, groups):
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    return Batches.of(
        create_local_df(spark, rows, "batch int, x__d7 double").repartition(3), "batch"
    )


def assert_exact_median_and_mean(spark, groups):
    actual = rows_of(make_batches(spark, groups).centres(col("x__d7")))
    assert [median for _, median, _ in actual] == [
        statistics.median(group) for group in groups
    ]
    assert [mean for *_, mean in actual] == pytest.approx(
        [statistics.fmean(g) for g in groups]
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-5, 50), min_size=1, max_size=12), min_size=20, max_size=40
    )
)
def test_median_is_exact_for_small_batches(spark, groups):
    assert_exact_median_and_mean(spark, groups)


def test_median_is_exact_when_quantile_sketch_is_approximate(spark):
    rng = random.Random(3)
    samples = [rng.expovariate(1) for _ in range(200_000)]
    assert_exact_median_and_mean(
        spark, [samples, sorted(samples[:99_999]), [1] * 50_000 + [9] * 50_000]
    )


def test_both_outlier_bounds_are_computed_before_filtering(spark):
    history = make_batches(
        spark, [[1, 3, 9, 9, 9, 9, 100], [100], [0.1, 0.3 + 1e-12, 0.9]]
    )
    trimmed_df = outliers.trim_outliers(history, Settings(features=("x",)))
    assert [
        total for _, total in rows_of(trimmed_df, "batch", "total")
    ] == pytest.approx([3, 9, 9, 9, 9, 100, 0.1, 0.3, 0.9])


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Scaling(standardize=False), [0.730463, 1.194318, 1.540963, 2.885846]),
        (
            Scaling(standardize=False, box_cox_lambda=0),
            [0.693147, 1.098612, 1.386294, 2.397895],
        ),
        (Scaling(correct_skew=False), [-0.848528, -0.565685, -0.282843, 1.697056]),
        (Scaling(skew_limit=1.02), [-0.848528, -0.565685, -0.282843, 1.697056]),
        (Scaling(correct_skew=False, standardize=False), [1, 2, 3, 10]),
    ],
)
def test_scaling_steps_are_configurable_and_match_in_batch_and_fitted_scalers(
    spark, rules, expected
):
    batch = make_batches(spark, [[1, 2, 3, 10]])
    per_batch_df = scaling.BatchScaler(["x__d7"], rules).transform(batch)
    fitted_df = scaling.FittedScaler.fit(batch.rows, ["x__d7"], rules).transform(
        batch.rows
    )
    for scaled_df in (per_batch_df, fitted_df):
        assert [z for ((z,),) in rows_of(scaled_df, "scaled")] == pytest.approx(
            expected, abs=1e-6
        )


def test_near_constant_features_and_single_device_batches_scale_to_zero(spark):
    batches = make_batches(spark, [[2, 2 + 1e-10, 2], [7], [1, 3]])
    scaled_df = scaling.BatchScaler(["x__d7"], Scaling()).transform(batches)
    assert [z for _, (z,) in rows_of(scaled_df, "batch", "scaled")] == [
        0,
        0,
        0,
        0,
        -1,
        1,
    ]


def test_only_features_that_are_nearly_all_zero_or_one_are_dropped(spark):
    examples_df = spark.range(200).selectExpr(
        "if(id < 199, 0, 5) AS zeros",
        "if(id < 199, 1, 5) AS ones",
        "2 AS twos",
        "if(id < 198, 0, 5) AS rare",
    )
    scaler = scaling.FittedScaler.fit(examples_df, examples_df.columns, Scaling())
    assert scaler.features == ["twos", "rare"]
    keep_all = replace(Scaling(), drop_near_constant=False)
    assert (
        len(
            scaling.FittedScaler.fit(
                examples_df, examples_df.columns, keep_all
            ).features
        )
        == 4
    )
    with pytest.raises(InputError, match="rare"):
        scaler.transform(examples_df.drop("rare"))


@pytest.fixture
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_device_ids_follow_code_point_order_across_partitions(spark, many_partitions):
    names = [f"tp{number}" for number in range(500)] + ["Z", "ä", "\uffee", "😀"]
    devices_df = create_local_df(
        spark, [(name,) for name in names * 2], "dev_name string"
    )
    assert rows_of(scaling.assign_device_ids(devices_df), "dev_id", "dev_name") == [
        *enumerate(sorted(names))
    ]
