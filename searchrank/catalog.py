"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from searchrank import streaming
from searchrank.plans import (
    audits,
    estimates,
    evaluation,
    experiments,
    exploration,
    exports,
    features,
    handover,
    ingest,
    merges,
    regression,
    sampling,
    saved_ranker,
    submissions,
    training,
)

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    merges,
    exploration,
    estimates,
    audits,
    features,
    sampling,
    exports,
    regression,
    training,
    saved_ranker,
    evaluation,
    experiments,
    submissions,
    handover,
    streaming,
)


def _is_job(member: object, module: ModuleType) -> bool:
    """Check for a public function of ``module`` that requires exactly ``spark`` and ``input_dir``."""
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return member.__module__.startswith(module.__name__) and required == [
        "spark",
        "input_dir",
    ]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


JOBS = discover_jobs(*_MODULES)

# Commands that take individual file paths instead of an input table directory.
FILE_COMMANDS: dict[str, Job] = {
    "train-files": handover.train_and_rank_files,
    "score-file": handover.score_ranking_file,
    "submit-scores": handover.submit_score_file,
}


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
