"""Check, clean and analyse customer and transaction tables on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from churnsift.jobs import catalog
from churnsift.jobs.inputs import SettingsConflictError, input_path, resolve_settings
from churnsift.jobs.publishing import report_text
from churnsift.plans.comparison import compare_runs
from churnsift.plans.run import load_completed_run, open_run
from churnsift.plans.stand_ins import generate_synthetic_tables
from churnsift.session import build_session, tune_shuffle_partitions
from churnsift.settings import Settings
from churnsift.sources.files import exists
from churnsift.sources.manifest import IncompleteOutputError
from churnsift.sources.tables import MissingColumnError, run_sql

logger = logging.getLogger("churnsift")

CELL_WIDTH = 80


class UsageError(Exception):
    """Raised when the command-line arguments are invalid."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (
        UsageError,
        IncompleteOutputError,
        MissingColumnError,
        SettingsConflictError,
    ) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def list_jobs(args: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for module in catalog.JOB_MODULES:
        print(f"\n{_docstring_summary(module)}")
        for name, job in catalog.get_module_jobs(module).items():
            print(f"  {name:<30}{_docstring_summary(job)}")


def generate(args: argparse.Namespace) -> None:
    """Write synthetic tables with data-quality issues. Existing tables are never overwritten."""
    spark = build_session(args.master)
    tables = generate_synthetic_tables(
        spark, args.customers, args.transactions, args.seed
    )
    paths = {name: input_path(args.data, name) for name in tables}
    if any(exists(spark, path) for path in paths.values()):
        raise UsageError(f"{args.data} already holds raw tables")
    for name, df in tables.items():
        df.write.parquet(paths[name])
        print(f"Wrote {paths[name]}")


def run_job(args: argparse.Namespace) -> None:
    """Run a job on a data directory, and show or write its result."""
    job = catalog.get_all_jobs().get(args.job)
    if job is None:
        raise UsageError(f"there is no job called {args.job}; see the list command")
    options = dict(args.option)
    if args.target:
        options["target"] = args.target
    spark = _create_session(args.data, args)
    if overrides := {
        f.name: v for f in fields(Settings) if (v := getattr(args, f.name)) is not None
    }:
        options["settings"] = _override_settings(
            resolve_settings(spark, args.data), overrides
        )
    parameters = inspect.signature(job).parameters
    if unknown_options := options.keys() - parameters.keys():
        raise UsageError(f"{args.job} takes no {', '.join(sorted(unknown_options))}")
    if "target" in parameters and "target" not in options:
        logger.warning(
            "Without --target, the tables that %s stores are not kept.", args.job
        )
    _write_or_show(job(spark, args.data, **options), args)


def show_report(args: argparse.Namespace) -> None:
    """Print and save the report and recommendations for a completed full run."""
    spark = _create_session(args.target, args)
    load_completed_run(spark, args.target)
    for row in report_text(spark, args.target).toLocalIterator():
        print(row.line)


def compare(args: argparse.Namespace) -> None:
    """List the clean rows that differ between two completed full runs."""
    _write_or_show(
        compare_runs(_create_session(args.new, args), args.old, args.new), args
    )


def query(args: argparse.Namespace) -> None:
    """Run SQL over the customers and transactions of a completed full run."""
    spark = _create_session(args.target, args)
    _write_or_show(
        run_sql(spark, open_run(spark, args.target), args.statement, dict(args.arg)),
        args,
    )


def _create_session(data_dir: str, args: argparse.Namespace) -> SparkSession:
    spark = build_session(args.master)
    if not exists(spark, data_dir):
        raise UsageError(f"{data_dir} does not exist")
    tune_shuffle_partitions(spark, data_dir)
    return spark


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, CELL_WIDTH)


def _override_settings(settings: Settings, overrides: dict[str, Any]) -> Settings:
    values = {
        name: tuple(v) if isinstance(v, list) else v for name, v in overrides.items()
    }
    try:
        return replace(settings, **values)
    except ValueError as error:
        raise UsageError(error) from error


def _parse_key_value(text: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _docstring_summary(obj: Any) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    session_parent = argparse.ArgumentParser(add_help=False)
    session_parent.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    data_parent = argparse.ArgumentParser(add_help=False)
    data_parent.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    target_parent = argparse.ArgumentParser(add_help=False)
    target_parent.add_argument("--target", required=True, help="folder of a full run")
    output_parent = argparse.ArgumentParser(add_help=False)
    output_parent.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    output_parent.add_argument(
        "--output", help="new Parquet folder for the whole result"
    )
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    age_range_kwargs = {"type": int, "nargs": 2, "metavar": ("LOW", "HIGH")}

    parser = argparse.ArgumentParser(prog="churnsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Any, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = _docstring_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_jobs)

    generate_parser = add_command("generate", generate, session_parent, data_parent)
    generate_parser.add_argument("--customers", type=int, default=2000)
    generate_parser.add_argument("--transactions", type=int, default=50_000)
    generate_parser.add_argument("--seed", type=int, default=42)

    run_parser = add_command("run", run_job, session_parent, data_parent, output_parent)
    run_parser.add_argument("job", help="a name from the list command")
    run_parser.add_argument(
        "--target", help="folder for the tables that the job stores"
    )
    run_parser.add_argument("--as-of", type=date.fromisoformat, metavar="DAY")
    run_parser.add_argument("--iqr-multiplier", type=float)
    run_parser.add_argument("--kept-ages", **age_range_kwargs)
    run_parser.add_argument("--plausible-ages", **age_range_kwargs)
    run_parser.add_argument("--trend-months", type=int)
    run_parser.add_argument(
        "--option", help="a parameter of the job, such as k=25", **key_value_kwargs
    )

    add_command("report", show_report, session_parent, target_parent)

    compare_parser = add_command("compare", compare, session_parent, output_parent)
    compare_parser.add_argument("old", help="folder of a full run")
    compare_parser.add_argument("new", help="folder of another")

    sql_parser = add_command("sql", query, session_parent, target_parent, output_parent)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--arg", help="the value of a marker such as :large", **key_value_kwargs
    )
    return parser
