"""Command-line interface for listing jobs, running a job and evaluating a threshold against stored sweeps."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from swipewatch import plans
from swipewatch.analytics import dashboard
from swipewatch.analytics.features import FEATURE_FORMS
from swipewatch.policy import Costs
from swipewatch.session import build_session
from swipewatch.sources.results import Results
from swipewatch.sources.tables import SCHEMAS
from swipewatch.streaming.runtime import StreamOptions

# ``run`` options passed to the job as keyword arguments, and those used to build its ``StreamOptions``.
_JOB_OPTIONS = (
    "output_dir",
    "model_dir",
    "stage",
    "threshold",
    "costs",
    "feature_form",
    "approximate",
)
_STREAM_OPTIONS = ("files_per_batch", "every")


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name, discovered from ``__all__`` in each ``plans`` module."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    modules = map(importlib.import_module, module_names)
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _costs(text: str) -> Costs:
    fn_cost, fp_cost = map(int, text.split(","))
    return Costs(fn_cost, fp_cost)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    session_parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(
        prog="swipewatch", description="Card-fraud analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    run_parser = subparsers.add_parser(
        "run", parents=[session_parser], help="run a job and show or save its result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--output-dir",
        help="where a job that stores tables, models or stream state keeps them",
    )
    run_parser.add_argument(
        "--stage", help="run_end_to_end only: the single stage to run"
    )
    run_parser.add_argument(
        "--model-dir", help="scoring jobs only: the output folder of a training job"
    )
    run_parser.add_argument(
        "--threshold",
        type=float,
        help="scoring jobs and reports: the score from which a row is flagged",
    )
    run_parser.add_argument(
        "--costs",
        type=_costs,
        metavar="MISS,ALERT",
        help="dollars per missed fraud and per false alert",
    )
    run_parser.add_argument(
        "--feature-form",
        choices=FEATURE_FORMS,
        help="train_model_experiments only: how windows count",
    )
    run_parser.add_argument(
        "--approximate",
        action="store_const",
        const=True,
        help="SMOTE only: approximate neighbours",
    )
    run_parser.add_argument(
        "--files-per-batch", type=int, help="streams only: the size of a micro-batch"
    )
    run_parser.add_argument(
        "--every",
        help="streams only: keep running, with a micro-batch at an interval like '10 seconds'",
    )
    run_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="the format of --save",
    )
    run_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to show"
    )

    readout_parser = subparsers.add_parser(
        "readout",
        parents=[session_parser],
        help="the key figures of one threshold and cost choice",
    )
    readout_parser.add_argument(
        "results_dir", help="an output folder that holds threshold sweeps"
    )
    readout_parser.add_argument("--model")
    readout_parser.add_argument("--threshold", type=Decimal)
    readout_parser.add_argument("--fn-cost", type=int, help="dollars per missed fraud")
    readout_parser.add_argument("--fp-cost", type=int, help="dollars per false alert")
    return parser


def _create_session(args: argparse.Namespace) -> SparkSession:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("swipewatch").setLevel(logging.INFO)
    return build_session(args.master, dict(args.conf))


def _list_jobs() -> None:
    for name, job in available_jobs().items():
        print(f"{name:<30} {inspect.getdoc(job).splitlines()[0]}")


def _get_provided_options(args: argparse.Namespace, names: Sequence[str]) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _run_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = available_jobs().get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job!r}; 'swipewatch list' names them all")
    job_kwargs = _get_provided_options(args, _JOB_OPTIONS)
    stream_options = _get_provided_options(args, _STREAM_OPTIONS)
    parameters = inspect.signature(job).parameters
    for name in (*job_kwargs, *stream_options):
        if ("options" if name in stream_options else name) not in parameters:
            parser.error(f"{args.job} does not take --{name.replace('_', '-')}")
    if stream_options:
        job_kwargs["options"] = StreamOptions(**stream_options)

    result_df = job(_create_session(args), args.data_dir, **job_kwargs)
    if args.save:
        result_df.write.format(args.format).option("header", True).save(args.save)
    else:
        result_df.show(args.rows, truncate=False)


def _show_threshold_metrics(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    request_row = (1, args.model, args.threshold, args.fn_cost, args.fp_cost)
    request_df = spark.createDataFrame([request_row], SCHEMAS["dashboard_requests"])
    sweeps_df = Results(spark, args.results_dir).read_sweeps(
        args.model or dashboard.DEFAULT_MODEL
    )
    dashboard.threshold_metrics(request_df, sweeps_df).drop("request_id").show(
        vertical=True, truncate=False
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
    elif args.command == "run":
        _run_job(parser, args)
    else:
        _show_threshold_metrics(args)
