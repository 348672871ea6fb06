"""Command-line interface: `python -m lagline JOB DATA_DIR [options]`. Job keyword arguments become CLI options."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lagline.plans import daily, landing
from lagline.plans.analysis import breakdowns, correlations, joins, profiles, samples
from lagline.plans.archives import loads as archive_loads
from lagline.plans.archives import reports as archive_reports
from lagline.plans.modelling import experiments, matrices, promotion, quantiles
from lagline.plans.monitoring import (
    batches,
    drift,
    listing,
    performance,
    quality,
    register,
)
from lagline.plans.scoring import forecast, requests, review
from lagline.plans.transit import exports, recovery
from lagline.plans.transit import loads as transit_loads
from lagline.plans.transit import reports as transit_reports
from lagline.plans.weather import loads as weather_loads
from lagline.plans.weather import reports as weather_reports
from lagline.session import build_session
from lagline.streaming import feed, scoring, weather

JOB_MODULES = (
    *(
        landing,
        archive_loads,
        archive_reports,
        transit_loads,
        exports,
        transit_reports,
        weather_loads,
        weather_reports,
    ),
    *(
        recovery,
        joins,
        samples,
        profiles,
        breakdowns,
        correlations,
        matrices,
        quantiles,
        promotion,
        experiments,
    ),
    *(
        requests,
        review,
        forecast,
        drift,
        batches,
        quality,
        performance,
        register,
        listing,
    ),
    *(feed, scoring, weather, daily),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: public functions in `JOB_MODULES` whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    accepted_types = (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )
    if bool in accepted_types:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif list[str] in accepted_types:
        kwargs = {"nargs": "+"}
    else:
        kwargs = {
            "type": next(
                (arg_type for arg_type in (int, float) if arg_type in accepted_types),
                str,
            )
        }
    option = f"--{parameter.name.replace('_', '-')}"
    if parameter.name == "out_dir":
        # Required because later runs could not locate output written to a directory the job chose itself.
        subparser.add_argument(
            option, required=True, help="the folder of the tables that jobs store"
        )
    else:
        subparser.add_argument(
            option, default=parameter.default, help="default: %(default)s", **kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lagline", description="Punctuality analytics for public transport."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing its start",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = discover_jobs()[args.pop("job")]
    save_path = args.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lagline").setLevel(logging.INFO)
    result = job(build_session(), **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
