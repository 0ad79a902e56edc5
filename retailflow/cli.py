"""Load, report on, follow and export point-of-sale data."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from retailflow.catalog import get_all_jobs
from retailflow.functions.csv_fields import QUOTE, CsvDialect
from retailflow.plans.buyers.report import lookup_report_rows, store_report
from retailflow.plans.documents.export import export_dataset
from retailflow.plans.loading import screening, strict
from retailflow.plans.quality.constraints import find_table_violations
from retailflow.schema import LINE_CHANGES, PRODUCT_UPDATES, TYPED_TABLES
from retailflow.session import build_session
from retailflow.sources.dataset import Dataset
from retailflow.streaming.maintenance import follow_and_record
from retailflow.streaming.runner import AVAILABLE_NOW, read_parquet_stream

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if it found a broken constraint."""
    logging.basicConfig()
    logging.getLogger("retailflow").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return int(bool(arguments.command(arguments)))


def rebuild(arguments: argparse.Namespace) -> bool:
    """Replace a dataset's tables by those of a folder of CSV extracts."""
    dialect = CsvDialect(arguments.escape, arguments.null_marker)
    multiline = arguments.multiline
    source = build_session(), arguments.extracts, arguments.root, dialect
    if arguments.on_fault == "stop":
        report = strict.rebuild_from_folder(*source, multiline=multiline)
        _show(report.table_sizes if report.published else report.violations)
        return not report.published
    coerce = arguments.on_fault == "coerce"
    published = screening.rebuild_from_folder(
        *source, coerce=coerce, multiline=multiline
    )
    _show(screening.count_outcomes(published))
    return False


def check(arguments: argparse.Namespace) -> bool:
    """Check the keys and references of a dataset's current tables."""
    violations = find_table_violations(
        TYPED_TABLES, _open_dataset(arguments).current().read
    )
    broken = not violations.isEmpty()
    if broken:
        _show(violations)
    return broken


def report(arguments: argparse.Namespace) -> None:
    """Store the report of who bought each product."""
    draft = _open_dataset(arguments).draft()
    store_report(draft)
    draft.publish()


def lookup(arguments: argparse.Namespace) -> None:
    """Show the stored report rows of some products."""
    _show(lookup_report_rows(_open_dataset(arguments).current(), arguments.product_ids))


def follow(arguments: argparse.Namespace) -> None:
    """Keep lines, products, stored report and price history current from two folders of feeds."""
    dataset = _open_dataset(arguments)
    files = arguments.files_per_batch
    follow_and_record(
        dataset,
        read_parquet_stream(dataset.spark, arguments.line_changes, LINE_CHANGES, files),
        read_parquet_stream(
            dataset.spark, arguments.product_updates, PRODUCT_UPDATES, files
        ),
        {"processingTime": arguments.every} if arguments.every else AVAILABLE_NOW,
    ).awaitTermination()


def export(arguments: argparse.Namespace) -> None:
    """Write the four JSON collections of a dataset."""
    request = arguments.root, arguments.folder, arguments.page_size
    _show(export_dataset(build_session(), *request, compression=arguments.compression))


def run(arguments: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    result = get_all_jobs()[arguments.job](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        _show(result)


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that can be run."""
    for name, job in get_all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="retailflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(command.__name__, help=command.__doc__)
        added.set_defaults(command=command)
        for name in positionals:
            added.add_argument(name)
        return added

    loading = add(rebuild, "extracts", "root")
    loading.add_argument(
        "--on-fault", choices=("stop", "quarantine", "coerce"), default="stop"
    )
    loading.add_argument(
        "--escape", default=QUOTE, help="the character before a quote in a field"
    )
    loading.add_argument(
        "--null-marker", default="", help="the unquoted text that means null"
    )
    loading.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="let quoted fields hold line breaks",
    )
    add(check, "root")
    add(report, "root")
    add(lookup, "root").add_argument("product_ids", type=int, nargs="+")
    following = add(follow, "root", "line_changes", "product_updates")
    following.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in such batches"
    )
    following.add_argument(
        "--every",
        help='keep running, with a batch at this interval, such as "1 minute"',
    )
    exporting = add(export, "root", "folder")
    exporting.add_argument(
        "--page-size",
        type=int,
        help="cut each document into pages of this many entries",
    )
    exporting.add_argument(
        "--compression", default="none", help="the files' codec, such as gzip"
    )
    running = add(run)
    running.add_argument("job", choices=get_all_jobs(), metavar="job")
    running.add_argument("data_dir")
    running.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    add(jobs)
    return parser


def _open_dataset(arguments: argparse.Namespace) -> Dataset:
    return Dataset(build_session(), arguments.root)


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=100)
