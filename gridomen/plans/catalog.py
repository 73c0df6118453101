"""Job registry, built from the plan functions whose signatures start with a session and inputs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridomen.plans import (
    arrivals,
    audits,
    features,
    grid,
    ingest,
    labelling,
    resumable,
    scoring,
    studies,
    training,
    upkeep,
)

_PREPARATION_MODULES = (ingest, grid, labelling, features, upkeep)
_PREDICTION_MODULES = (training, scoring, arrivals, resumable)
_ANALYSIS_MODULES = (audits, studies)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    leading_params = list(inspect.signature(member).parameters)[:2]
    return leading_params in (["spark", "data"], ["spark", "source"])


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (*_PREPARATION_MODULES, *_PREDICTION_MODULES, *_ANALYSIS_MODULES)
    for name, member in vars(module).items()
    if _is_job(member) and member.__module__ == module.__name__
}
