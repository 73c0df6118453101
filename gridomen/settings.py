"""Input source and job configuration. Values are validated on construction."""

import re
import typing
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass
from datetime import UTC, datetime

from gridomen.errors import SettingsError

LEVELS = ("meter", "lv", "mv")
AVERAGING_METHODS = ("none", "active_meters", "period_meters", "topology")

# Columns that share a table with feature columns, reserved to prevent name collisions.
_RESERVED_NAMES = {
    *LEVELS,
    *("src_file", "dev_name", "event_day", "eval_date", "outage_date", "days_before"),
    *("events", "files", "meters", "labels", "target", "cause", "cause_class"),
    *("block", "bucket", "later", "part"),
}


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class Lookback:
    """Feature aggregation window: ``period`` days, split into buckets of ``interval`` days."""

    period: int = 7
    interval: int = 7

    def __post_init__(self) -> None:
        _require(
            0 < self.interval <= self.period and self.period % self.interval == 0,
            f"period {self.period} is not a positive multiple of interval {self.interval}",
        )

    @property
    def bucket_ends(self) -> range:
        """The maximum lookback offset of each bucket in days, most recent bucket first."""
        return range(self.interval, self.period + 1, self.interval)

    @staticmethod
    def column(feature: str, bucket_end: int) -> str:
        """Return the column name for a feature's sum over one bucket, such as ``overheat__d14``."""
        return f"{feature}__d{bucket_end}"


@dataclass(frozen=True)
class LabelRules:
    """Criteria for using outages as labels: exclusive period bounds and a minimum gap."""

    after: datetime = datetime(2018, 1, 10, tzinfo=UTC)
    before: datetime = datetime(2019, 7, 1, tzinfo=UTC)
    min_gap_days: int = 8

    def __post_init__(self) -> None:
        is_tz_aware = self.after.tzinfo is not None and self.before.tzinfo is not None
        _require(is_tz_aware, "the bounds of the label period need a UTC offset")
        _require(self.after < self.before, "the label period is empty")
        _require(self.min_gap_days >= 1, "min_gap_days must be at least 1")


@dataclass(frozen=True)
class Scaling:
    """Feature preprocessing settings."""

    drop_near_constant: bool = True
    near_constant_share: float = 0.995
    correct_skew: bool = True
    skew_limit: float = 0.75
    box_cox_lambda: float = 0.15
    standardize: bool = True

    def __post_init__(self) -> None:
        _require(
            0 < self.near_constant_share <= 1, "near_constant_share must be in (0, 1]"
        )
        _require(self.skew_limit >= 0, "skew_limit must not be negative")


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted tree classifier.

    Training stops early if another tree would reduce the loss over all examples by a fraction less
    than ``min_improvement``. Set it to 0 to disable early stopping and train all ``trees``. MLlib
    does not regularize leaf values, so ``min_leaf_examples`` keeps deep trees from overfitting.
    """

    trees: int = 400
    max_depth: int = 20
    learning_rate: float = 0.1
    min_leaf_examples: int = 10
    min_improvement: float = 0.02
    seed: int = 7

    def __post_init__(self) -> None:
        _require(self.trees >= 1, "trees must be at least 1")
        _require(1 <= self.max_depth <= 30, "max_depth must be from 1 to 30")
        _require(0 < self.learning_rate <= 1, "learning_rate must be in (0, 1]")
        _require(self.min_leaf_examples >= 1, "min_leaf_examples must be at least 1")
        _require(0 <= self.min_improvement < 1, "min_improvement must be in [0, 1)")


@dataclass(frozen=True)
class Cascade:
    """The number of rescoring rounds and the probability a device must exceed in each."""

    rounds: int = 5
    threshold: float = 0.95
    strict_start: bool = False
    strict_threshold: float = 0.97

    def __post_init__(self) -> None:
        _require(self.rounds >= 1, "rounds must be at least 1")
        for value in (self.threshold, self.strict_threshold):
            _require(0 <= value <= 1, f"threshold {value} is not a probability")

    @property
    def thresholds(self) -> list[float]:
        """The threshold for each rescoring round, in order."""
        first_threshold = self.strict_threshold if self.strict_start else self.threshold
        return [float(first_threshold)] + [float(self.threshold)] * (self.rounds - 1)


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    ``level`` is the device level at which features and warnings are computed. ``averaging`` selects
    the denominator for event counts: none, the number of meters that sent the code that day, the
    number of meters seen in the log file, or the device's meter count in the topology.
    """

    level: str = "lv"
    averaging: str = "topology"
    features: tuple[str, ...] = (
        "power_cycle",
        "overvoltage",
        "voltage_resume",
        "undervoltage",
        "phase_loss",
        "neutral_fault",
        "overheat",
    )
    outlier_factor: float = 3.0
    lookback: Lookback = Lookback()
    labels: LabelRules = LabelRules()
    scaling: Scaling = Scaling()
    boosting: Boosting = Boosting()
    cascade: Cascade = Cascade()

    def __post_init__(self) -> None:
        _require(
            self.level in LEVELS, f"unknown level {self.level!r}; choose from {LEVELS}"
        )
        _require(
            self.averaging in AVERAGING_METHODS,
            f"unknown averaging {self.averaging!r}; choose from {AVERAGING_METHODS}",
        )
        _require(
            0 < len(self.features) == len(set(self.features)), "list each feature once"
        )
        for name in self.features:
            _require(
                re.fullmatch("[a-z][a-z0-9_]*", name) is not None,
                f"feature {name!r} is not a lower-case identifier",
            )
            _require(
                name not in _RESERVED_NAMES,
                f"{name!r} is taken and cannot name a feature",
            )
        _require(self.outlier_factor >= 1, "outlier_factor must be at least 1")

    @property
    def effective_averaging(self) -> str:
        """The averaging method to apply. Always ``none`` at meter level, where a device is one meter."""
        return "none" if self.level == "meter" else self.averaging

    @property
    def feature_columns(self) -> list[str]:
        """The model input column names, one per feature and lookback bucket."""
        bucket_ends = self.lookback.bucket_ends
        return [
            Lookback.column(feature, end)
            for end in bucket_ends
            for feature in self.features
        ]


DEFAULTS = Settings()


@dataclass(frozen=True)
class LogColumns:
    """Source column names for the five required log fields."""

    meter: str = "meter"
    lv: str = "lv"
    mv: str = "mv"
    ts: str = "ts"
    code: str = "code"


@dataclass(frozen=True)
class LogSource:
    """The meter log source: a directory of CSV files, or a table with ``src_file`` and ``src_seq``.

    For a directory, only files whose name contains ``name_contains`` are read. ``multiline`` allows
    line breaks in quoted fields. The ``staged`` format refers to a table written by the staging
    job, which needs no parsing. ``time_formats`` are Spark datetime patterns accepted in addition
    to the strict format. ``levels`` lists the hierarchy levels above the meter, lowest first; any
    level other than ``lv`` and ``mv`` is read from a column of the same name.
    """

    path: str
    format: str = "csv"
    name_contains: str = ".csv"
    recursive: bool = False
    multiline: bool = True
    columns: LogColumns = LogColumns()
    time_formats: tuple[str, ...] = ()
    levels: tuple[str, ...] = ("lv", "mv")

    def __post_init__(self) -> None:
        _require(0 < len(self.levels) == len(set(self.levels)), "list each level once")
        for name in self.further_levels:
            is_reserved = name in {*_RESERVED_NAMES, *asdict(self.columns)}
            _require(
                bool(re.fullmatch("[a-z][a-z0-9_]*", name)) and not is_reserved,
                f"{name!r} cannot name a level",
            )

    @property
    def further_levels(self) -> list[str]:
        """The configured levels other than ``lv`` and ``mv``."""
        return [name for name in self.levels if name not in ("lv", "mv")]

    @property
    def fields(self) -> dict[str, str]:
        """The mapping from each field to its source column name."""
        return asdict(self.columns) | {name: name for name in self.further_levels}


@dataclass(frozen=True)
class RegisterSource:
    """An outage register's path and column mapping. File order is used if ``order`` is unset."""

    path: str
    time: str
    customers: str
    substation: str
    cause: str
    order: str = ""
    time_formats: tuple[str, ...] = ()


@dataclass(frozen=True)
class Inputs:
    """The locations of all inputs. Each job reads only those it needs."""

    log: LogSource
    registers: tuple[RegisterSource, ...] = ()
    event_codes: str = ""
    cause_lists: str = ""
    model_trees: str = ""

    @classmethod
    def in_folder(cls, base_dir: str) -> "Inputs":
        """Create inputs for the standard layout: one Parquet table per input under ``base_dir``."""

        def get_table_path(name: str) -> str:
            return f"{str(base_dir).rstrip('/')}/{name}.parquet"

        return cls(
            log=LogSource(get_table_path("meter_log"), format="parquet"),
            registers=(
                RegisterSource(
                    get_table_path("register_2018"),
                    time="started_at",
                    customers="customers_off",
                    substation="station",
                    cause="fault_cause",
                    order="row_no",
                ),
                RegisterSource(
                    get_table_path("register_2019"),
                    time="begin_time",
                    customers="consumers_hit",
                    substation="object_name",
                    cause="cause_text",
                    order="entry_no",
                ),
            ),
            event_codes=get_table_path("event_codes"),
            cause_lists=get_table_path("cause_lists"),
            model_trees=get_table_path("model_trees"),
        )


def from_config(target_type: type, value: object, key_path: str) -> typing.Any:
    """Deserialize parsed TOML into ``target_type``, rejecting unknown keys and type mismatches."""
    if is_dataclass(target_type):
        _require(isinstance(value, Mapping), f"{key_path} must be a table of settings")
        field_types = {field.name: field.type for field in fields(target_type)}
        unknown_keys = sorted(value.keys() - field_types.keys())
        _require(
            not unknown_keys,
            f"unknown setting(s) in {key_path}: {', '.join(unknown_keys)}",
        )
        kwargs = {
            key: from_config(field_types[key], item, f"{key_path}.{key}")
            for key, item in value.items()
        }
        try:
            return target_type(**kwargs)
        except TypeError as error:
            raise SettingsError(f"{key_path} is incomplete: {error}") from error
    if typing.get_origin(target_type) is tuple:
        _require(isinstance(value, (list, tuple)), f"{key_path} must be a list")
        return tuple(
            from_config(typing.get_args(target_type)[0], item, key_path)
            for item in value
        )
    if target_type is float and type(value) is int:
        return float(value)
    _require(
        type(value) is target_type, f"{key_path} must be of type {target_type.__name__}"
    )
    return value


def with_overrides(base: Settings, overrides: object, key_path: str) -> Settings:
    """Return ``base`` with parsed TOML overrides applied and validated by ``from_config``."""
    _require(isinstance(overrides, Mapping), f"{key_path} must be a table of settings")
    merged = asdict(base)
    for key, value in overrides.items():
        is_nested = isinstance(value, Mapping) and isinstance(merged.get(key), Mapping)
        merged[key] = {**merged[key], **value} if is_nested else value
    return from_config(Settings, merged, key_path)
