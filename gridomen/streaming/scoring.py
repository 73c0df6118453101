"""Generate outage warnings for each log file on arrival. Files must be complete when they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridomen.execution import run_concurrently, collect_distinct_values
from gridomen.models.boosted import OutageModel
from gridomen.models.validation import fit_model
from gridomen.operators.batches import Batches
from gridomen.operators.cascade import Rescoring
from gridomen.plans import Run
from gridomen.plans.scoring import rescore_and_report, score_and_report
from gridomen.sources.versioned import VersionedTable
from gridomen.streaming.base import StreamJob, is_new_batch, split_batch
from gridomen.streaming.training import ExampleStream


class WarningStream(StreamJob):
    """Scores each file independently on arrival and writes its reports.

    Uses the model supplied in the inputs, falling back to the trained model. Replaying a
    micro-batch is idempotent because it overwrites the same reports.
    """

    name = "warnings"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.model = run.given_model if run.inputs.model_trees else run.trained_model

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        score_and_report(self.run.over(batch_df), self.model)

    def result(self) -> DataFrame:
        return self.run.workspace.summary_reports(self.settings.level)


class RetrainingStream(ExampleStream):
    """Updates the training examples, retrains when labels arrive, and scores each new file.

    The model version is the ID of the micro-batch that trained it. Files that arrive before a model
    can distinguish the two classes stay pending and are scored by the first usable model.
    """

    name = "retraining"

    def __init__(self, run: Run) -> None:
        super().__init__(run)
        self.candidates = VersionedTable(
            self.spark, f"{self.folder}/candidates", col("src_file")
        )
        self.scores = VersionedTable(
            self.spark, f"{self.folder}/scores", col("src_file")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self.scores, batch_id):
            return
        log, outages = split_batch(batch_df)
        (version, model), new_files = run_concurrently(
            self.spark,
            lambda: self._newest_model(self.merge(log, outages, batch_id), batch_id),
            lambda: self._store_candidates(self.run.over(log)),
        )
        pending_files = sorted({*self.scores.note.get("waiting", []), *new_files})
        files_to_score, pending_files = (
            ([], pending_files) if model.trees is None else (pending_files, [])
        )
        candidates = Batches.of(self.candidates.read(files_to_score), "src_file")
        outcomes = rescore_and_report(
            self.run,
            Rescoring(candidates, model, self.settings.scaling),
            files_to_score,
        )
        scores = outcomes.selectExpr(
            "src_file",
            "dev_name",
            "eval_date",
            f"{version}L AS model_version",
            f"{model.examples}L AS train_rows",
            "rounds_passed",
            "p_outage",
            "flagged",
        )
        self.scores.replace(
            scores,
            files_to_score,
            batch_id=batch_id,
            model_version=version,
            waiting=pending_files,
        )

    def result(self) -> DataFrame:
        """Return every scored device with its prediction and the model version used."""
        return self.scores.read()

    def model_path(self, version: int) -> str:
        """Return the storage path for a model version."""
        return f"{self.folder}/models/version={version}"

    def _store_candidates(self, batch_run: Run) -> list[str]:
        files = collect_distinct_values(batch_run.file_summary, "src_file")
        self.candidates.replace(batch_run.scorable(batch_run.history).rows, files)
        return files

    def _newest_model(
        self, has_new_labels: bool, batch_id: int
    ) -> tuple[int, OutageModel]:
        version = self.scores.note.get("model_version")
        if version is not None and not has_new_labels:
            model = OutageModel.load(self.spark, self.model_path(version))
            if model.trees is not None:
                return version, model
        model = fit_model(self.examples.read(), self.settings)
        model.save(self.spark, self.model_path(batch_id))
        return batch_id, model
