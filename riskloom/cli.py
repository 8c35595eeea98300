"""Run one of the library's jobs on Spark."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Sequence

from riskloom.errors import RiskloomError
from riskloom.model.classifier import TrainingSettings
from riskloom.plans.catalog import Job, get_all_jobs
from riskloom.session import build_session
from riskloom.sources.sinks import OutputFolder

_OPTION_HELP = {
    "data_dir": "folder with the input tables",
    "output_dir": "folder to publish into",
    "bundle_dir": "saved model bundle",
    "run_dir": "output folder of a training run",
    "run_id": "number under which the run is reported",
    "labelled_path": "labelled transactions, as Parquet or headed CSV",
    "unlabelled_path": "transactions to score, as Parquet or headed CSV",
    "sessions_path": "device sessions, as Parquet or headed CSV",
    "input_path": "transactions to score, as Parquet or headed CSV",
    "model_path": "SentencePiece model file",
    "every": "keep running and look for input at this interval, such as '1 minute'",
    "score_header": "name of the score column: isFraud or isFraud_prob",
    "length": "number of rows to list",
    "extra_columns": "further transaction columns to use, such as 'merchant string, basket int'",
    "extra_session_columns": "further session measures to use, such as 'id_12 double'",
}
# Omitting this in the Python API trains a new model. The CLI requires it to avoid accidental training.
_REQUIRED_OPTIONS = {"bundle_dir"}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> int:
    """Run the job named on the command line. Return exit status 1 if its input is invalid."""
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    job = jobs[args.job]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = job(spark, **_build_job_arguments(job, args))
    except RiskloomError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    if args.result_dir:
        result = OutputFolder(spark, args.result_dir).write_table(args.job, result)
    result.show()
    return 0


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            if parameter.annotation is TrainingSettings:
                for field in dataclasses.fields(TrainingSettings):
                    _add_option(subparser, field.name, field.default)
            else:
                _add_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--result-dir", help="also store the result there, as Parquet"
        )
        subparser.add_argument(
            "--master", help="Spark master, when not run by spark-submit"
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    if default is inspect.Parameter.empty or name in _REQUIRED_OPTIONS:
        kwargs = {"required": True}
    elif isinstance(default, bool):
        kwargs = {"default": default, "action": argparse.BooleanOptionalAction}
    else:
        kwargs = {"default": default, "type": str if default is None else type(default)}
    help_text = _OPTION_HELP.get(name, f"default: {default}")
    parser.add_argument(f"--{name.replace('_', '-')}", help=help_text, **kwargs)


def _build_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, object]:
    def resolve_value(parameter: inspect.Parameter) -> object:
        if parameter.annotation is not TrainingSettings:
            return getattr(args, parameter.name)
        names = (field.name for field in dataclasses.fields(TrainingSettings))
        return TrainingSettings(**{name: getattr(args, name) for name in names})

    return {
        parameter.name: resolve_value(parameter)
        for parameter in _get_job_parameters(job)
    }


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]
