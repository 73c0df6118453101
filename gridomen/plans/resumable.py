"""Batch scoring of log files that checkpoints its progress and can resume after any interruption."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from gridomen.execution import run_concurrently, create_local_df
from gridomen.operators.batches import Batches
from gridomen.operators.cascade import Rescoring
from gridomen.plans.run import Data, PreparedRun, StoringRun
from gridomen.plans.scoring import rescore_and_report
from gridomen.settings import DEFAULTS, Settings
from gridomen.sources.versioned import VersionedTable

FILES_PER_STEP = 32
_LEDGER_SCHEMA = (
    "src_file string, run_no int, log_rows bigint, eval_date date, "
    "devices_scored bigint, devices_flagged bigint"
)


class ResumableScoringRun:
    """A resumable scoring run over a workspace with a stored topology.

    A file's scorable rows are stored when it is first seen, so the log is parsed only once across
    restarts. A file is committed to the ledger only after both of its reports are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        data: Data,
        out_dir: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.run = PreparedRun(spark, data, settings, out_dir)
        state_dir = self.run.workspace.path("scoring_state", settings.level)
        self.candidates = VersionedTable(
            spark, f"{state_dir}/candidates", col("src_file")
        )
        self.summaries = VersionedTable(spark, f"{state_dir}/file_summaries")
        self.ledger = VersionedTable(spark, f"{state_dir}/ledger")

    def score_unfinished(self, stop_after: int | None = None) -> DataFrame:
        """Score pending files in name order, up to ``stop_after`` if set, and return the ledger."""
        if self.ledger.version == 0:
            self.ledger.replace(
                create_local_df(self.run.spark, [], _LEDGER_SCHEMA), files=[], runs=0
            )
        progress = self.ledger.note
        pending_files = sorted(set(self.run.log_files).difference(progress["files"]))
        self._store_candidates(pending_files)
        for files in batched(pending_files[:stop_after], FILES_PER_STEP):
            self._finish(files, run_no=progress["runs"] + 1)
        return self.ledger.read()

    def _store_candidates(self, files: Sequence[str]) -> None:
        stored_files = self.summaries.note.get("files", [])
        new_files = sorted(set(files).difference(stored_files))
        if not new_files:
            return
        run = self.run.over_files(new_files)
        self.candidates.replace(run.scorable(run.history).rows, new_files)
        self.summaries.replace(
            self.summaries.union_with(run.file_summary), files=stored_files + new_files
        )

    def _finish(self, files: Sequence[str], run_no: int) -> None:
        run = self.run
        candidates = Batches.of(self.candidates.read(files), "src_file")
        rescoring = Rescoring(candidates, run.given_model, run.settings.scaling)
        counts = (
            rescore_and_report(run, rescoring, files)
            .groupBy("src_file")
            .agg(
                count("*").alias("devices_scored"),
                expr("count_if(flagged) devices_flagged"),
            )
        )
        ledger_entries = (
            self.summaries.read()
            .filter(col("src_file").isin(*files))
            .selectExpr("src_file", f"{run_no} AS run_no", "log_rows", "eval_date")
            .join(counts, "src_file", "left")
            .fillna(0)
        )
        completed_files = [*self.ledger.note["files"], *files]
        self.ledger.replace(
            self.ledger.union_with(ledger_entries), files=completed_files, runs=run_no
        )


def resume_scoring_run(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the log in two runs that share only stored state, and return their ledger.

    The first run stops halfway through the files. The second resumes and scores the remainder.
    """
    run = StoringRun(spark, data, settings, out_dir)
    root = run.workspace.root
    if not run.workspace.has_topology():
        run_concurrently(spark, lambda: run.topology, lambda: run.log_files)
    ResumableScoringRun(spark, data, root, settings).score_unfinished(
        (len(run.log_files) + 1) // 2
    )
    return ResumableScoringRun(spark, data, root, settings).score_unfinished()
