"""Command-line interface. Each job is a subcommand with arguments and help derived from its signature and docstring."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from playmix.catalog import metric_named
from playmix.operators.classify import Metric
from playmix.plans import (
    builds,
    charts,
    corrections,
    dashboard_audits,
    estimates,
    feed_audits,
    feed_changes,
    freshness,
    history,
    ingest,
    linkage,
    metrics,
    personnel,
    phases,
    plays,
    quality,
    ratings,
    seasons,
    styles,
    tendencies,
    trends,
    views,
)
from playmix.plans.models import conversions, coverage, forecasts, pass_calls, pressure
from playmix.plans.steps import counting, drawing, storage
from playmix.session import build_session
from playmix.streaming import feeds, games, shares

JOB_MODULES = (
    *(
        ingest,
        feed_audits,
        plays,
        metrics,
        personnel,
        builds,
        corrections,
        views,
        charts,
        quality,
        dashboard_audits,
    ),
    *(
        feed_changes,
        history,
        freshness,
        linkage,
        seasons,
        trends,
        phases,
        tendencies,
        estimates,
        ratings,
        styles,
    ),
    *(conversions, pass_calls, pressure, coverage, forecasts),
    *(feeds, shares, games),
    *(storage, counting, drawing),
)

ARGUMENT_HELP = {
    "data_dir": "folder of the input tables",
    "output_dir": "folder for what the job writes; a new one in the shared checkpoint folder if left out",
    "store_dir": "folder of the metric store",
    "history_dir": "folder in which metric_store_history has written the history",
    "season": "the one season to work on",
    "metric": "a metric's display name, such as 'Air Yards'",
    "every": "keep running and look for new files this often, such as '5 minutes'",
}


def find_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take ``(spark, data_dir, ...)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, program: str = "playmix"
) -> argparse.ArgumentParser:
    """Build a parser whose parsed namespace holds the selected ``job`` and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--result",
            help="a new folder to write the result to as Parquet, instead of showing it",
        )
        subparser.set_defaults(job=job)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    types = typing.get_args(parameter.annotation) or (parameter.annotation,)
    options = {
        "type": metric_named if types[0] is Metric else types[0],
        "help": ARGUMENT_HELP.get(parameter.name),
    }
    if typing.get_origin(parameter.annotation) is tuple:
        options["nargs"] = "+" if ... in types else len(types)
    if parameter.default is inspect.Parameter.empty:
        subparser.add_argument(parameter.name, **options)
    else:
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            **options,
        )


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = JOB_MODULES,
    program: str = "playmix",
) -> None:
    """Run one job, then save its result or show the first rows."""
    arguments = vars(build_parser(modules, program).parse_args(argv))
    job = arguments.pop("job")
    result_dir = arguments.pop("result")
    result = job(build_session(), **arguments)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)
