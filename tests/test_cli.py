"""Test the prepare, train and score modes and individual jobs with a TOML config and CSV inputs."""

import shutil
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.csv as csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gridomen import Settings, SettingsError, cli
from gridomen.plans import Run, features, modes
from gridomen.settings import Boosting, Cascade
from gridomen.sources.workspace import Workspace
from gridomen.streaming.training import ExampleStream
from tests.grids import write_tables
from tests.support import assert_same_rows, sample_folder

CONFIG = """
output = "{folder}/out"

[inputs]
log = {{ path = "{folder}/logs" }}
event_codes = "{folder}/event_codes.csv"
cause_lists = "{folder}/cause_lists.csv"

[[inputs.registers]]
path = "{folder}/register_2019.csv"
time = "begin_time"
customers = "consumers_hit"
substation = "object_name"
cause = "cause_text"

[settings]
boosting = {{ trees = 3, max_depth = 2 }}
cascade = {{ rounds = 2, threshold = 0.7 }}
"""


@pytest.fixture
def config(tmp_path):
    """Write four months of the sample log as CSV, including multiline text fields, and return the config path."""
    sample_dir = Path(sample_folder("sf0.01"))
    for name in ("event_codes", "cause_lists", "register_2019"):
        csv.write_csv(
            pq.read_table(sample_dir / f"{name}.parquet"), tmp_path / f"{name}.csv"
        )
    log = pq.read_table(sample_dir / "meter_log.parquet").sort_by("src_seq")
    (tmp_path / "logs").mkdir()
    for name in (f"log_2019-0{month}.csv" for month in range(1, 5)):
        rows = log.filter(pc.field("src_file") == name).drop_columns(
            ["src_seq", "src_file"]
        )
        csv.write_csv(rows.combine_chunks(), tmp_path / "logs" / name)
    path = tmp_path / "gridomen.toml"
    path.write_text(CONFIG.format(folder=tmp_path))
    return str(path)


def test_modes_share_only_persisted_artifacts_and_report_missing_ones(
    spark, config, tmp_path, capsys
):
    def run_cli(mode):
        return cli.main([mode, "--config", config]), capsys.readouterr().err

    exit_code, stderr = run_cli("train")
    assert exit_code == 2 and "the stored label table is missing" in stderr
    assert run_cli("prepare") == (0, "")
    exit_code, stderr = run_cli("score")
    assert exit_code == 2 and "the trained model is missing" in stderr
    assert run_cli("train") == (0, "")

    workspace = Workspace(spark, f"{tmp_path}/out")
    loaded_config = cli.Config.load(config)
    predictions_df = modes.run_mode(
        spark, "score", loaded_config.inputs, workspace.root, loaded_config.settings()
    )
    flagged_df = predictions_df.filter("flagged").drop("rounds_passed", "flagged")
    assert not flagged_df.isEmpty()
    assert_same_rows(workspace.summary_reports("lv"), flagged_df)
    sample_run = Run(spark, sample_folder("sf0.01"))
    sample_run.log = sample_run.log.filter(
        "src_file BETWEEN 'log_2019-01' AND 'log_2019-05'"
    )
    assert_same_rows(workspace.topology(), sample_run.topology)


def test_job_uses_its_own_defaults_for_settings_missing_from_config(
    spark, odd_grid, tmp_path, capsys
):
    path = tmp_path / "gridomen.toml"
    settings = 'settings = { features = ["phase_loss"] }'
    path.write_text(f'output = "{tmp_path}"\ninputs = "{odd_grid}"\n{settings}')
    assert cli.main(["job", "history_features_bucketed", "--config", str(path)]) == 0
    output_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert output_df.columns[3:] == ["phase_loss__d7", "phase_loss__d14"]


def test_stream_reads_inputs_from_landing_directories(spark, odd_grid, tmp_path):
    for table in Path(odd_grid).iterdir():
        (tmp_path / table.name).mkdir()
        shutil.copy(table, tmp_path / table.name / "delivery-1.parquet")
    path = tmp_path / "gridomen.toml"
    path.write_text(f'output = "{tmp_path}/out"\ninputs = "{tmp_path}"')
    assert cli.main(["job", "update_topology", "--config", str(path)]) == 0
    assert cli.main(["stream", "examples", "--config", str(path)]) == 0
    run = Run(spark, odd_grid, out_dir=f"{tmp_path}/out")
    assert_same_rows(
        ExampleStream(run).result(), run.examples.drop("cause", "cause_class")
    )


def test_invalid_settings_and_unknown_modes_fail_fast(tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", None)
    path = tmp_path / "gridomen.toml"
    path.write_text('output = "out"\ninputs = "in"\nsettings.lookback.period = 10')
    assert cli.main(["score", "--config", str(path)]) == 2
    assert "not a positive multiple" in capsys.readouterr().err
    with pytest.raises(SettingsError, match="unknown mode 'predict'"):
        modes.run_mode(None, "predict", "in", "out")


def test_list_command_prints_jobs_with_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert "predict_outages\n    Report, for each log file" in capsys.readouterr().out
    assert {job.__annotations__["return"] for job in cli.JOBS.values()} == {DataFrame}


def test_example_config_is_valid_and_matches_defaults():
    example = cli.Config.load(str(Path(__file__).parents[1] / "gridomen.example.toml"))
    assert example.overrides and example.settings() == cli.DEFAULTS


def test_training_and_scoring_can_start_from_the_daily_matrix(
    spark, odd_grid, tmp_path
):
    settings = Settings(
        boosting=Boosting(trees=2, max_depth=2), cascade=Cascade(rounds=1)
    )
    direct_run = Run(spark, odd_grid, settings)
    modes.run_mode(
        spark, "prepare", odd_grid, str(tmp_path), settings, daily_matrix=True
    )
    fitted_df, predictions_df = (
        modes.run_mode(
            spark, mode, f"{tmp_path}/gone", str(tmp_path), settings, daily_matrix=True
        )
        for mode in ("train", "score")
    )
    assert_same_rows(fitted_df.drop("p_outage"), direct_run.examples)
    keys = ["src_file", "dev_name", "eval_date"]
    assert_same_rows(
        predictions_df.select(*keys),
        direct_run.scorable(direct_run.history).rows.select(*keys),
    )
