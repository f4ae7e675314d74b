"""Command-line interface. See ``python -m ledgersift --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgersift.config import DECISION_SETTINGS, Settings
from ledgersift.detectors.registry import ModelRegistry
from ledgersift.features.stored_ledger import Ledger, StoredLedger
from ledgersift.plans import (
    detectors,
    ensemble,
    evaluation,
    features,
    loading,
    reports,
    rules,
    service,
    streams,
)
from ledgersift.plans.workspace import WORKSPACE_CONF_KEY
from ledgersift.reports.metrics import read_metrics
from ledgersift.run import RunPaths, run_detection
from ledgersift.session import build_session
from ledgersift.sources import csv, files
from ledgersift.sources.schemas import TRANSACTION_SCHEMA, to_ddl

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ensemble,
        service,
        loading,
        features,
        detectors,
        rules,
        evaluation,
        reports,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (AnalysisException, OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgersift", description="Transaction monitoring on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    detect_parser = add_command("detect", _detect)
    detect_parser.add_argument("input", help="the transactions: a file or a folder")
    detect_parser.add_argument(
        "output", help="the folder for everything that has no path of its own"
    )
    detect_parser.add_argument(
        "--format",
        choices=["parquet", "csv", "stored"],
        default="parquet",
        help="the input's format",
    )
    detect_parser.add_argument(
        "--settings",
        help="JSON file with any fields of Settings, such as tuned weights",
    )
    detect_parser.add_argument(
        "--contamination",
        type=float,
        help=f"expected share of anomalies ({Settings.contamination})",
    )
    detect_parser.add_argument(
        "--threshold",
        type=float,
        help=f"lowest score that is flagged ({Settings.score_threshold})",
    )
    detect_parser.add_argument(
        "--seed", type=int, help=f"seed of the isolation forest ({Settings.seed})"
    )
    detect_parser.add_argument(
        "--load-model",
        action="store_true",
        help="use any saved model; weights and threshold apply",
    )
    detect_parser.add_argument(
        "--save-model", action="store_true", help="save a newly fitted model"
    )
    detect_parser.add_argument(
        "--no-report", action="store_true", help="skip the risk report"
    )
    detect_parser.add_argument(
        "--no-csv",
        action="store_true",
        help="skip the CSV copies and the features in the results",
    )
    detect_parser.add_argument(
        "--restate",
        action="store_true",
        help="replace only the input's months in the results",
    )
    for path in fields(RunPaths):
        detect_parser.add_argument(
            f"--{path.name.replace('_', '-')}-path", dest=path.name, metavar="PATH"
        )

    store_parser = add_command("store", _store)
    store_parser.add_argument("input", help="the transactions: a file or a folder")
    store_parser.add_argument(
        "output", help="the folder of the stored ledger, which gets a new version"
    )
    store_parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the input's format",
    )

    job_parser = add_command("job", _job)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command 'jobs'"
    )
    job_parser.add_argument("data_dir", help="the folder of the input tables")
    job_parser.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    job_parser.add_argument(
        "--workspace",
        help="keep models, tables and stream checkpoints here between runs",
    )

    add_command("jobs", _jobs)
    add_command("model", _model).add_argument(
        "path", help="the folder of a saved model"
    )
    add_command("metrics", _metrics).add_argument(
        "path", help="the metrics file of a run"
    )
    return parser


def _drop_none_values(**values: object) -> dict[str, object]:
    return {name: value for name, value in values.items() if value is not None}


def _read_input(spark: SparkSession, options: argparse.Namespace) -> Ledger:
    if options.format == "stored":
        return StoredLedger(spark, options.input)
    if options.format == "csv":
        return csv.read_transactions(spark, options.input)
    return spark.read.schema(to_ddl(TRANSACTION_SCHEMA)).parquet(options.input)


def _store(options: argparse.Namespace) -> None:
    """Put transactions in account order once, for runs of 'detect --format stored'."""
    spark = build_session(options.master)
    StoredLedger(spark, options.output).write(_read_input(spark, options))


def _detect(options: argparse.Namespace) -> None:
    """Score transactions with the ensemble, and write results, metrics and the risk report."""
    spark = build_session(options.master)
    overrides = _drop_none_values(
        contamination=options.contamination,
        score_threshold=options.threshold,
        seed=options.seed,
    )
    user_settings = (
        files.read_json(spark, options.settings) if options.settings else {}
    ) | overrides
    path_overrides = _drop_none_values(
        **{path.name: getattr(options, path.name) for path in fields(RunPaths)}
    )
    paths = replace(RunPaths.under(options.output), **path_overrides)
    if any(files.is_within(spark, options.input, path) for path in astuple(paths)):
        raise ValueError("the input lies within an output that this run would replace")
    metrics = run_detection(
        _read_input(spark, options),
        paths,
        Settings.from_dict(user_settings),
        load_model=options.load_model,
        save_model=options.save_model,
        report=not options.no_report,
        csv=not options.no_csv,
        restate=options.restate,
        **{
            name: user_settings[name]
            for name in DECISION_SETTINGS
            if name in user_settings
        },
    )
    print(json.dumps(metrics, indent=2))


def _job(options: argparse.Namespace) -> None:
    """Run one of the ready-made jobs."""
    spark = build_session(
        options.master, _drop_none_values(**{WORKSPACE_CONF_KEY: options.workspace})
    )
    result = JOBS[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, function in JOBS.items():
        print(f"{name:31}{inspect.getdoc(function)}")


def _model(options: argparse.Namespace) -> None:
    """Describe a saved model."""
    ModelRegistry(build_session(options.master), options.path).describe().show()


def _metrics(options: argparse.Namespace) -> None:
    """Show the metrics that a run published."""
    print(
        json.dumps(read_metrics(build_session(options.master), options.path), indent=2)
    )
