"""Command-line entry point for running jobs directly or through ``spark-submit``."""

import argparse
import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from txnrisk import plans
from txnrisk.session import build_session


def jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return public ``(spark, data_dir, ...)`` functions in ``modules`` (default: ``txnrisk.plans``), keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    )
    return {
        name: func
        for module in modules or map(importlib.import_module, module_names)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="txnrisk", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(offered.items()):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new folder as Parquet, instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter.annotation),
            )
    return parser


def _argparse_options(annotation) -> dict:
    """Return the ``add_argument`` options for a parameter's type annotation."""
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+"}
    if typing.get_origin(annotation) is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    return {"type": next(iter(typing.get_args(annotation)), annotation)}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    args = vars(_build_parser(offered or jobs()).parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    result_df = job(build_session(), args.pop("data_dir"), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
