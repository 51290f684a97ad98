"""Command-line interface: ``python -m docketry JOB --data DIR --output DIR``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from docketry.plans import (
    audits,
    end_to_end,
    extraction,
    field_matching,
    intake,
    maintenance,
    noise_model,
    scans,
    ticketing,
    values,
    vocabulary,
    weight_study,
)
from docketry.run import Run, load_settings
from docketry.settings import SettingsError
from docketry.storage import scratch_scope
from docketry.streaming import calls, documents, images, monitors

_JOB_MODULES = (
    *(end_to_end, intake, scans, field_matching, extraction, values, ticketing, audits),
    *(noise_model, weight_study, vocabulary, maintenance),
    *(documents, images, calls, monitors),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
}


def _parse_setting_override(text: str) -> dict[str, Any]:
    """Parse an override such as ``thresholds.posterior=0.8`` into a nested dict. Non-JSON values stay strings."""
    path, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        override = json.loads(value)
    except json.JSONDecodeError:
        override = value
    for key in reversed(path.split(".")):
        override = {key: override}
    return override


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    add("--data", metavar="DIR", help="folder that holds the inputs as <table>.parquet")
    add(
        "--output",
        metavar="DIR",
        required=True,
        help="folder for stored tables, files and checkpoints",
    )
    add(
        "--settings",
        metavar="FILE",
        action="append",
        default=[],
        help="JSON settings; may be repeated",
    )
    add(
        "--set",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        type=_parse_setting_override,
        help="one setting; likewise",
    )
    add("--show", metavar="N", type=int, default=10, help="rows of the report to print")

    parser = argparse.ArgumentParser(
        prog="docketry",
        description="Turn scanned delivery tickets into checked records.",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common_parser],
            help=docstring.splitlines()[0],
            description=docstring,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its report to ``reports/<job>`` and clean up its scratch space."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"docketry {args.job}").getOrCreate()
    try:
        settings = load_settings(spark, *args.settings)
        for override in (*args.set, {"output_dir": args.output}):
            settings = settings.updated(override)
        with scratch_scope():
            report = JOBS[args.job](spark, args.data, settings)
            stored_report = Run(spark, args.data, settings, reads=[]).store_report(
                f"reports/{args.job}", report
            )
    except SettingsError as error:
        parser.error(str(error))
    stored_report.show(args.show)
