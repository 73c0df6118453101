"""Job inputs and shared pipeline steps, each evaluated lazily and at most once per run."""

from collections.abc import Callable, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit, unix_date

from gridomen.errors import SettingsError
from gridomen.execution import (
    MAX_LISTED_VALUES,
    collect_bounded,
    run_concurrently,
    collect_distinct_values,
    materialize,
    hint_join_by_size,
)
from gridomen.models.boosted import OutageModel
from gridomen.models.tree_table import TREE_COLUMNS, TreeTableModel
from gridomen.operators import daily, events, history, labels, outliers, topology
from gridomen.operators.batches import Batches
from gridomen.operators.cascade import Rescoring, Scorer
from gridomen.settings import DEFAULTS, Inputs, Settings
from gridomen.sources.logs import read_log
from gridomen.sources.registers import read_registers
from gridomen.sources.tables import read_input
from gridomen.sources.workspace import Workspace

# Job inputs: a directory in the standard layout, or an explicit path for each input.
Data = str | Inputs


class Run:
    """Job context that computes each dataset on first access and writes no results.

    A stored topology is reused if available, since new logs alone cover too little of the grid.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Data,
        settings: Settings = DEFAULTS,
        out_dir: str | None = None,
    ) -> None:
        self.spark = spark
        self.inputs = data if isinstance(data, Inputs) else Inputs.in_folder(data)
        self.settings = settings
        self.workspace = Workspace(spark, out_dir)
        self._staging = Lock()

    def over(self, log: DataFrame) -> "Run":
        """Return a run over other log rows, such as a micro-batch, reusing this run's topology."""
        return _SubsetRun(self, log)

    def over_files(self, files: Sequence[str]) -> "Run":
        """Return a run restricted to the given log files."""
        return self.over(self.log.filter(col("src_file").isin(list(files))))

    @property
    def substation_level(self) -> str:
        """The configured level, validated as LV or MV for steps that use outages or meter counts."""
        if self.settings.level == "meter":
            raise SettingsError("this job needs the level 'lv' or 'mv'")
        return self.settings.level

    # Inputs

    @cached_property
    def log(self) -> DataFrame:
        """The input log, either raw or already staged."""
        with self._staging:
            return read_log(self.spark, self.inputs.log, self.workspace)

    @cached_property
    def event_codes(self) -> DataFrame:
        """Lookup table mapping event codes to the configured features."""
        columns = ["code", "feature"]
        codes = read_input(
            self.spark, self.inputs.event_codes, columns, "the event code table"
        )
        return hint_join_by_size(
            codes.filter(codes.feature.isin(*self.settings.features)).select(*columns)
        )

    @cached_property
    def cause_lists(self) -> DataFrame:
        """Lookup table mapping outage causes to cause lists."""
        columns = ["cause", "list_name"]
        causes = read_input(
            self.spark, self.inputs.cause_lists, columns, "the cause list table"
        )
        return hint_join_by_size(causes.select(*columns))

    @cached_property
    def outages(self) -> DataFrame:
        """The entries from all outage registers."""
        return read_registers(self.spark, self.inputs.registers)

    @cached_property
    def given_model(self) -> TreeTableModel:
        """The pretrained model supplied with the inputs."""
        trees = read_input(
            self.spark, self.inputs.model_trees, TREE_COLUMNS, "the stored model"
        )
        return TreeTableModel.from_table(trees)

    @cached_property
    def trained_model(self) -> OutageModel:
        """The model that a training job saved in the workspace for this level."""
        return OutageModel.load(
            self.spark, self.workspace.model_path(self.settings.level)
        )

    @cached_property
    def log_files(self) -> list[str]:
        """The sorted log file names."""
        return collect_distinct_values(self.log, "src_file")

    # Grid topology

    @cached_property
    def placements(self) -> DataFrame:
        """The distinct (meter, lv, mv) combinations in the log."""
        return topology.placements(events.clean_names(self.log))

    @cached_property
    def topology(self) -> DataFrame:
        """The complete placements with the meter counts of their substations."""
        if self.workspace.has_topology():
            return self.workspace.topology()
        return topology.topology_from_placements(self.placements)

    @cached_property
    def substation_table(self) -> DataFrame:
        """The levels and meter counts of each substation."""
        if self.workspace.has_topology():
            return materialize(topology.substations_from_topology(self.topology))
        return materialize(topology.substations_from_placements(self.placements))

    @cached_property
    def substations(self) -> DataFrame:
        """``substation_table`` with a size-based hint for joining to larger tables."""
        return hint_join_by_size(self.substation_table)

    @cached_property
    def meters(self) -> DataFrame | None:
        """The meter counts used to normalize ``activity`` sums, or None if not needed."""
        if self.settings.effective_averaging != "topology":
            return None
        return topology.get_meter_counts(self.substations, self.settings.level)

    # Outages

    @cached_property
    def classified(self) -> DataFrame:
        """The register entries in the label period, with their cause class and target."""
        return labels.classify_entries(
            self.outages, self.cause_lists, self.settings.labels
        )

    @cached_property
    def matched(self) -> DataFrame:
        """The ``classified`` entries with the topology levels that their substation names match."""
        join_inputs = run_concurrently(
            self.spark, lambda: self.classified, lambda: self.substations
        )
        return labels.match_levels(*join_inputs)

    @cached_property
    def labels(self) -> DataFrame:
        """The training labels for both substation levels."""
        return labels.build_labels(self.matched, self.settings.labels)

    # Features

    @cached_property
    def events(self) -> DataFrame:
        """The log rows that are valid events at the configured level."""
        return events.events(events.parse_log_dates(self.log), self.settings.level)

    @cached_property
    def activity(self) -> DataFrame:
        """The base activity table from which all features are aggregated."""
        return daily.activity(self.events, self.event_codes, self.settings)

    @cached_property
    def daily_matrix(self) -> DataFrame:
        """The features per file, device and day."""
        features = self.settings.features
        activity, meter_counts = run_concurrently(
            self.spark, lambda: self.activity, lambda: self.meters
        )
        totals = daily.sum_activity(activity, daily.ACTIVITY_KEYS, features)
        return daily.divide_by_meter_count(totals, meter_counts, features)

    @cached_property
    def file_summary(self) -> DataFrame:
        """The row count and evaluation date of each file."""
        is_valid_event = events.is_event(self.settings.level)
        return materialize(
            history.file_summary(events.parse_log_dates(self.log), is_valid_event)
        )

    @cached_property
    def evaluation_dates(self) -> DataFrame:
        """The last complete day of each file that has events, with a size-based join hint."""
        return hint_join_by_size(
            self.file_summary.select("src_file", "eval_date").dropna()
        )

    @cached_property
    def recent_log(self) -> DataFrame:
        """The log filtered at scan time to a slight superset of each file's lookback window."""
        start_epoch_day = unix_date(history.lookback_start(self.settings.lookback))
        start_days = self.file_summary.select("src_file", start_epoch_day).dropna()
        return events.prefilter_since_per_file(
            self.log, dict(collect_bounded(start_days, MAX_LISTED_VALUES, "log files"))
        )

    @cached_property
    def history(self) -> DataFrame:
        """The features of active devices over each file's latest complete lookback window."""

        def compute_sums() -> DataFrame:
            eval_dates = self.evaluation_dates
            recent_activity = self._recent_activity(lambda: self.recent_log)
            return materialize(
                history.lookback_sums_per_file(
                    recent_activity, eval_dates, self.settings
                )
            )

        return self.active_features(compute_sums)

    @cached_property
    def latest_history(self) -> DataFrame:
        """``history`` across all files combined, so late-arriving rows in any file are included."""

        def compute_sums() -> DataFrame:
            eval_date = history.last_complete_day(self.events)
            start_date = date_sub(
                lit(eval_date).cast("date"), self.settings.lookback.period - 1
            )
            recent_activity = self._recent_activity(
                lambda: events.prefilter_since(self.log, start_date)
            )
            return materialize(
                history.lookback_sums_as_of(recent_activity, eval_date, self.settings)
            )

        return self.active_features(compute_sums)

    @cached_property
    def examples(self) -> DataFrame:
        """The training examples at the configured level: pre-outage features with their label."""
        outages, _ = run_concurrently(
            self.spark, lambda: self.labels, lambda: self.activity
        )
        return self.features_before(outages, "target", "cause", "cause_class")

    def active_features(self, compute_sums: Callable[[], DataFrame]) -> DataFrame:
        """Normalize the lookback sums from ``compute_sums`` by meter count and drop inactive devices.

        The sums do not depend on the meter counts, so the two log scans run concurrently.
        """
        columns = self.settings.feature_columns
        totals, meter_counts = run_concurrently(
            self.spark, compute_sums, lambda: self.meters
        )
        return history.drop_inactive_rows(
            daily.divide_by_meter_count(totals, meter_counts, columns), columns
        )

    def features_before(
        self, outages: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        """Compute features as of the day before each outage at this level that has prior log data."""
        columns = self.settings.feature_columns
        pre_outage_days = labels.get_pre_outage_days(
            outages, self.substation_level, *passthrough_columns
        )
        totals = history.lookback_sums_per_anchor(
            pre_outage_days, self.activity, self.settings
        )
        averages = daily.divide_by_meter_count(totals, self.meters, columns)
        return averages.select("dev_name", "eval_date", *columns, *passthrough_columns)

    def _recent_activity(self, get_recent_log: Callable[[], DataFrame]) -> DataFrame:
        """Return activity covering at least the lookback window, pruning old rows before parsing."""
        if self.settings.effective_averaging == "period_meters":
            # Older rows still contribute to the per-file meter count used for averaging.
            return self.activity
        return self.over(get_recent_log()).activity

    # Scoring

    @cached_property
    def file_rescoring(self) -> Rescoring:
        """Each file's ``history`` with outliers removed, prepared for scoring by ``given_model``."""
        features, model = run_concurrently(
            self.spark, lambda: self.history, lambda: self.given_model
        )
        return self.rescoring(features, model)

    def scorable(self, features: DataFrame, batch: str = "src_file") -> Batches:
        """Group ``features`` into batches and remove the outliers from each."""
        return outliers.scorable(Batches.of(features, batch), self.settings)

    def rescoring(
        self, features: DataFrame, model: Scorer, batch: str = "src_file"
    ) -> Rescoring:
        """Remove outliers from each batch of ``features`` and prepare it for scoring."""
        return Rescoring(self.scorable(features, batch), model, self.settings.scaling)


class PreparedRun(Run):
    """A run that reads the topology and labels written to the workspace by an upstream job."""

    @cached_property
    def topology(self) -> DataFrame:
        return self.workspace.topology()

    @cached_property
    def substation_table(self) -> DataFrame:
        return materialize(topology.substations_from_topology(self.topology))

    @cached_property
    def labels(self) -> DataFrame:
        return self.workspace.labels()


class StoringRun(PreparedRun):
    """A run that reads the stored topology and labels, building and writing them if missing."""

    @cached_property
    def topology(self) -> DataFrame:
        return (
            self.workspace.topology()
            if self.workspace.has_topology()
            else self.rebuild_topology()
        )

    @cached_property
    def labels(self) -> DataFrame:
        return (
            self.workspace.labels()
            if self.workspace.has_labels()
            else self.rebuild_labels()
        )

    def rebuild_topology(self) -> DataFrame:
        """Rebuild the topology from this run's log and overwrite the stored table."""
        return self.workspace.save_topology(
            topology.topology_from_placements(self.placements)
        )

    def rebuild_labels(self) -> DataFrame:
        """Rebuild the labels from this run's registers and overwrite the stored table."""
        return self.workspace.save_labels(
            labels.build_labels(self.matched, self.settings.labels)
        )


class MatrixRun(PreparedRun):
    """A run that also reads the stored daily matrix, so training and scoring do not need the log."""

    @cached_property
    def activity(self) -> DataFrame:
        level = self.settings.level
        matrix = self.workspace.daily_matrix(level, self.settings.features)
        return matrix.withColumnRenamed(level, "dev_name")

    @property
    def events(self) -> DataFrame:
        return self.activity

    @property
    def meters(self) -> None:
        return None

    @cached_property
    def file_summary(self) -> DataFrame:
        return materialize(history.file_summary(self.activity, lit(True)))

    def _recent_activity(self, get_recent_log: Callable[[], DataFrame]) -> DataFrame:
        return self.activity


class _SubsetRun(Run):
    """A run over the given log rows that delegates event codes and topology to its parent run."""

    def __init__(self, parent: Run, log: DataFrame) -> None:
        super().__init__(
            parent.spark, parent.inputs, parent.settings, parent.workspace.root
        )
        self._whole = parent
        self.log = log

    @property
    def event_codes(self) -> DataFrame:
        return self._whole.event_codes

    @property
    def topology(self) -> DataFrame:
        return self._whole.topology

    @property
    def substation_table(self) -> DataFrame:
        return self._whole.substation_table

    @property
    def substations(self) -> DataFrame:
        return self._whole.substations
