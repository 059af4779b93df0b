"""Command-line interface for file-to-file reports, file ingestion and catalog jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerfold.catalog import all_jobs
from ledgerfold.deliveries.invoice_files import InvoiceLoader
from ledgerfold.functions.csv_text import Dialect
from ledgerfold.plans.csv_reports import publish_cube_report, publish_ordered_report
from ledgerfold.session import build_session
from ledgerfold.sources.stored import write_batch
from ledgerfold.streaming.csv_folder import FolderTotals


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerfold", description="Subtotal reports over invoice ledgers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, reads_csv: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if reads_csv:
            subparser.add_argument(
                "--invoices", required=True, help="invoice CSV files"
            )
            subparser.add_argument(
                "--separator", default=",", help="the input's cell separator"
            )
            subparser.add_argument(
                "--single-line",
                action="store_true",
                help="no cell holds a line break (faster)",
            )
        return subparser

    subtotals_parser = add_command("subtotals", _subtotals, reads_csv=True)
    subtotals_parser.add_argument("--tiers", required=True, help="tier CSV files")
    subtotals_parser.add_argument("--output", required=True, help="the file to write")

    cube_parser = add_command("cube", _cmd_cube, reads_csv=True)
    cube_parser.add_argument("--tiers", required=True, help="tier CSV files")
    cube_parser.add_argument(
        "--output", required=True, help="the prefix of the files to write"
    )
    cube_parser.add_argument("--shards", type=int, help="the number of files to write")
    cube_parser.add_argument(
        "--strict", action="store_true", help="fail on an invoice without a tier"
    )

    for report_parser in (subtotals_parser, cube_parser):
        report_parser.add_argument(
            "--whole-numbers",
            action="store_true",
            help="sum values exactly, as 64-bit integers",
        )
        report_parser.add_argument(
            "--output-separator", default=",", help="the report's cell separator"
        )
        report_parser.add_argument(
            "--quote-all", action="store_true", help="quote every cell of the report"
        )

    load_parser = add_command("load", _cmd_load, reads_csv=True)
    load_parser.add_argument(
        "--output", required=True, help="the folder of the typed table"
    )

    watch_parser = add_command("watch", _cmd_watch, reads_csv=True)
    watch_parser.add_argument(
        "--output", required=True, help="the folder of the stored figures"
    )
    watch_parser.add_argument(
        "--every",
        help="keep running, and look for files at this interval, e.g. '1 minute'",
    )

    run_parser = add_command("run", _cmd_run)
    run_parser.add_argument(
        "job",
        choices=all_jobs(),
        metavar="job",
        help="a name that the 'jobs' command lists",
    )
    run_parser.add_argument("--data", required=True, help="the ledger folder")
    run_parser.add_argument(
        "--output",
        help="the folder for the job's files and its result; else the first rows are shown",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="fail instead of quarantining",
    )
    run_parser.add_argument("--every", help="keep a stream running at this interval")

    add_command("jobs", _cmd_jobs)
    return parser


def _subtotals(args: argparse.Namespace) -> None:
    """Write the ordered report as one CSV file."""
    publish_ordered_report(
        _get_session(), args.invoices, args.tiers, args.output, **_format_options(args)
    )


def _cmd_cube(args: argparse.Namespace) -> None:
    """Write the main report, with its grand total, as CSV shards."""
    paths = (args.invoices, args.tiers, args.output)
    publish_cube_report(
        _get_session(),
        *paths,
        strict=args.strict,
        shards=args.shards,
        **_format_options(args),
    )


def _cmd_load(args: argparse.Namespace) -> None:
    """Validate a folder's new invoice files and append them to a typed table."""
    InvoiceLoader(_get_session(), args.output).load(args.invoices, _build_dialect(args))


def _cmd_watch(args: argparse.Namespace) -> None:
    """Keep figures per entity current from a folder of invoice files."""
    totals = FolderTotals(_get_session(), args.output)
    totals.follow(args.invoices, _build_dialect(args), args.every)
    totals.read().show()


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a job on a ledger folder."""
    job = all_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("strict", "every")
        if getattr(args, name) is not None
    }
    unsupported = [f"--{name}" for name in options if name not in job_params]
    if unsupported:
        raise SystemExit(f"{args.job} doesn't take {' or '.join(unsupported)}")
    if "output_dir" in job_params:
        options["output_dir"] = args.output
    result = job(_get_session(), args.data, **options)
    if args.output:
        write_batch(result, f"{args.output}/result")
    else:
        result.show()


def _cmd_jobs(args: argparse.Namespace) -> None:
    """List the jobs that 'run' accepts."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _format_options(args: argparse.Namespace) -> dict:
    return {
        "dialect": _build_dialect(args),
        "value_type": "bigint" if args.whole_numbers else "double",
        "output_dialect": Dialect(
            separator=args.output_separator, quote_all=args.quote_all
        ),
    }


def _build_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(separator=args.separator, multiline=not args.single_line)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
