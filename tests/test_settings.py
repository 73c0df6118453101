"""Tests that settings are validated on construction, before any Spark job runs."""

from datetime import UTC, datetime

import pytest

from gridomen import Inputs, Settings, SettingsError
from gridomen.settings import (
    Boosting,
    Cascade,
    LabelRules,
    Lookback,
    from_config,
    with_overrides,
)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (Lookback, {"period": 10, "interval": 4}),
        (Lookback, {"period": 0, "interval": 7}),
        (Lookback, {"period": 7, "interval": 0}),
        (Lookback, {"period": -14, "interval": -7}),
        (Settings, {"level": "hv"}),
        (Settings, {"averaging": "median"}),
        (Settings, {"features": ()}),
        (Settings, {"features": ("sag", "sag")}),
        (Settings, {"features": ("phase 1",)}),
        (Settings, {"features": ("meters",)}),
        (Cascade, {"rounds": 0}),
        (Cascade, {"threshold": 95}),
        (Boosting, {"trees": 0}),
        (Boosting, {"max_depth": 31}),
        (LabelRules, {"after": datetime(2018, 1, 1)}),
        (LabelRules, {"before": datetime(2017, 1, 1, tzinfo=UTC)}),
    ],
)
def test_invalid_values_are_rejected(kind, values):
    with pytest.raises(SettingsError):
        kind(**values)


def test_defaults_match_production_values():
    settings = Settings()
    boosting = settings.boosting
    assert (boosting.trees, boosting.max_depth, boosting.learning_rate) == (
        400,
        20,
        0.1,
    )
    assert settings.cascade.thresholds == [0.95] * 5
    assert Cascade(rounds=3, strict_start=True).thresholds == [0.97, 0.95, 0.95]


def test_feature_columns_list_most_recent_bucket_first():
    settings = Settings(features=("a", "b"), lookback=Lookback(6, 3))
    assert settings.feature_columns == ["a__d3", "b__d3", "a__d6", "b__d6"]


def test_overrides_change_only_specified_fields():
    base = Settings(boosting=Boosting(trees=5))
    overridden = with_overrides(
        base, {"boosting": {"max_depth": 2}, "outlier_factor": 4}, "settings"
    )
    assert overridden == Settings(
        boosting=Boosting(trees=5, max_depth=2), outlier_factor=4.0
    )


@pytest.mark.parametrize(
    ("overrides", "named"),
    [
        ({"levle": "lv"}, "levle"),
        ({"cascade": {"round": 1}}, "settings.cascade"),
        ({"cascade": {"rounds": "5"}}, "settings.cascade.rounds"),
        ({"features": "sag"}, "settings.features"),
        ({"lookback": 7}, "settings.lookback"),
    ],
)
def test_invalid_override_error_includes_config_key(overrides, named):
    with pytest.raises(SettingsError, match=named):
        with_overrides(Settings(), overrides, "settings")


def test_incomplete_register_error_includes_config_key():
    config = {"log": {"path": "logs"}, "registers": [{"path": "outages.csv"}]}
    with pytest.raises(SettingsError, match="inputs.registers is incomplete"):
        from_config(Inputs, config, "inputs")
