"""Command-line interface for running the three production modes, or any job or stream by name."""

import argparse
import inspect
import sys
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridomen.errors import InputError, SettingsError
from gridomen.plans import PreparedRun, modes
from gridomen.plans.catalog import JOBS
from gridomen.session import session_builder
from gridomen.settings import DEFAULTS, Inputs, Settings, from_config, with_overrides
from gridomen.sources.workspace import Workspace
from gridomen.streaming.base import await_all
from gridomen.streaming.launch import STREAMS, launch


@dataclass(frozen=True)
class Config:
    """Parsed TOML config: output directory, inputs and overrides for a job's default settings."""

    output: str
    inputs: Inputs
    overrides: dict

    @classmethod
    def load(cls, path: str) -> "Config":
        """Load and validate the config file. Does not require a Spark session."""
        try:
            with open(path, "rb") as file:
                raw_config = tomllib.load(file)
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error
        if unknown_keys := sorted(raw_config.keys() - {"output", "inputs", "settings"}):
            raise SettingsError(f"unknown key(s) in {path}: {', '.join(unknown_keys)}")
        raw_inputs = raw_config.get("inputs")
        if isinstance(raw_inputs, str):
            inputs = Inputs.in_folder(raw_inputs)
        else:
            inputs = from_config(Inputs, raw_inputs, "inputs")
        output = from_config(str, raw_config.get("output"), "output")
        config = cls(output, inputs, raw_config.get("settings", {}))
        config.settings()
        return config

    def settings(self, base: Settings = DEFAULTS) -> Settings:
        """Return the ``base`` settings with the config overrides applied."""
        return with_overrides(base, self.overrides, "settings")

    def call(self, spark: SparkSession, job: Callable[..., DataFrame]) -> DataFrame:
        """Call a job with the config values that its signature accepts."""
        parameters = inspect.signature(job).parameters
        kwargs = {
            "data": self.inputs,
            "source": self.inputs.log,
            "out_dir": self.output,
        }
        if "settings" in parameters:
            kwargs["settings"] = self.settings(parameters["settings"].default)
        return job(
            spark, **{name: kwargs[name] for name in kwargs.keys() & parameters.keys()}
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output path and return the exit code."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for kind, catalog in (("job", JOBS), ("stream", STREAMS)):
            for name, job in catalog.items():
                print(f"{kind} {name}\n    {_job_summary(job)}")
        return 0
    try:
        config = Config.load(arguments.config)
        spark = session_builder(f"gridomen {arguments.command}").getOrCreate()
        print(arguments.action(spark, config, arguments))
    except (SettingsError, InputError) as error:
        print(f"gridomen: {error}", file=sys.stderr)
        return 2
    return 0


def _run_mode(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> str:
    mode = arguments.command
    settings = config.settings()
    modes.run_mode(
        spark,
        mode,
        config.inputs,
        config.output,
        settings,
        arguments.daily_matrix,
        arguments.given_model,
    )
    return config.output


def _run_job(spark: SparkSession, config: Config, arguments: argparse.Namespace) -> str:
    workspace = Workspace(spark, config.output)
    workspace.save_table(
        config.call(spark, JOBS[arguments.name]), "results", arguments.name
    )
    return workspace.path("results", arguments.name)


def _run_stream(
    spark: SparkSession, config: Config, arguments: argparse.Namespace
) -> str:
    run = PreparedRun(spark, config.inputs, config.settings(), config.output)
    trigger = {"processingTime": arguments.every} if arguments.every else {}
    await_all(launch(run, arguments.name, **trigger))
    return run.workspace.path("streams", arguments.name)


def _job_summary(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gridomen", description="Outage warnings from meter logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable[..., str], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--config", required=True, help="TOML file with paths and settings"
        )
        subparser.set_defaults(action=action)
        return subparser

    for name, mode in modes.MODES.items():
        subparser = add_command(name, _run_mode, _job_summary(mode))
        subparser.add_argument(
            "--daily-matrix",
            action="store_true",
            help="prepare also stores the daily matrix; train and score read it instead of the log",
        )
        subparser.set_defaults(given_model=False)
        if name == "score":
            subparser.add_argument(
                "--given-model",
                action="store_true",
                help="score with inputs.model_trees",
            )
    job = add_command("job", _run_job, "Run one job and store its result as Parquet.")
    job.add_argument("name", choices=JOBS, metavar="name")
    stream = add_command(
        "stream", _run_stream, "Let a streaming job work off what has landed."
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running, with a batch at this interval: '10 minutes'"
    )
    subparsers.add_parser("list", help="Describe every job and stream.")
    return parser
