"""Run a report or job from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import re
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from realmscope import plans, streaming
from realmscope.sources.storage import get_job_dir

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running jobs would otherwise fill the checkpoint directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs and micro-batches repeatedly reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``15m``, ``2h`` or ``7d``."""
    match = re.fullmatch(r"(\d+)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{DURATION_UNITS[match[2]]: int(match[1])})


def moment(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, matching how the tables store time."""
    value = datetime.fromisoformat(text)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


# How each option type is parsed and how its format is shown in the help text.
ARGPARSE_KWARGS_BY_TYPE = {
    datetime: {"type": moment, "metavar": "YYYY-MM-DDTHH:MM"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    timedelta: {"type": duration, "metavar": "N{s,m,h,d}"},
    int: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    bool: {"action": argparse.BooleanOptionalAction},
    str: {"type": str},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return batch and streaming jobs by name: functions that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="realmscope", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, job in sorted(discover_jobs().items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--out-dir", help="keep the outputs here instead of printing a sample"
        )
        subparser.add_argument("--local-cores", type=int, help="run on this machine")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            if param.name != "out_dir":
                param_type, *_ = typing.get_args(param.annotation) or [param.annotation]
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    default=param.default,
                    help=None if param.default is None else "default: %(default)s",
                    **ARGPARSE_KWARGS_BY_TYPE[param_type],
                )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then write its output to ``<out_dir>/result`` or show the first rows."""
    param_names = list(inspect.signature(args.job).parameters)[1:]
    result = args.job(spark, **{name: getattr(args, name) for name in param_names})
    if args.out_dir:
        out_dir = get_job_dir(spark, args.name, args.out_dir)
        result.write.mode("overwrite").parquet(f"{out_dir}/result")
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``realmscope`` command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("realmscope").setLevel(logging.INFO)

    builder = SparkSession.builder.appName(f"realmscope {args.name}").config(
        map=SPARK_CONF
    )
    if args.local_cores:
        builder = (
            builder.master(f"local[{args.local_cores}]")
            .config("spark.sql.shuffle.partitions", args.local_cores)
            .config("spark.driver.memory", "8g")
            .config("spark.ui.enabled", False)
        )
    with builder.getOrCreate() as spark:
        try:
            run(spark, args)
        except ValueError as error:
            raise SystemExit(f"realmscope: {error}") from error
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            path = error.getMessageParameters()["path"]
            raise SystemExit(f"realmscope: {path} not found") from error
