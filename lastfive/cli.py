"""Clutch-time analytics for basketball play-by-play archives."""

import argparse
import inspect
from collections.abc import Sequence

from lastfive.plans.catalog import jobs
from lastfive.rules import Rules
from lastfive.scoring.reports import run_reports
from lastfive.session import build_session
from lastfive.sources.csv_files import write_scores_csv

_CSV_SWITCHES = {
    "infer_types": "let Spark infer the types of number columns",
    "multi_line": "allow line breaks in quoted values; each file is then one task",
    "backslash_escapes": "inner quotes follow a backslash instead of being doubled",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="lastfive", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    report_parser = subparsers.add_parser(
        "report", help="print the three reports for CSV files of plays"
    )
    report_parser.add_argument("path", help="a .csv file, or a folder of them")
    report_parser.add_argument("--player", help="the exact name to drill down on")
    report_parser.add_argument(
        "--export", metavar="FOLDER", help="replace this folder with all scores"
    )
    for name, help_text in _CSV_SWITCHES.items():
        report_parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    report_parser.add_argument(
        "--fix-missed-two-weight", action="store_true", help="see lastfive.Rules"
    )
    report_parser.add_argument(
        "--fix-visitor-side", action="store_true", help="see lastfive.Rules"
    )
    report_parser.set_defaults(command=_run_report)

    run_parser = subparsers.add_parser(
        "run", help="run a named job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=jobs(), metavar="job", help="a name shown by 'lastfive jobs'"
    )
    run_parser.add_argument(
        "data_dir", help="the folder with plays.parquet and the other tables"
    )
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new folder"
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the named jobs").set_defaults(
        command=_list_jobs
    )

    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        parser.exit(1, f"lastfive: {error}\n")


def _run_report(options: argparse.Namespace) -> None:
    rules = Rules(
        fix_missed_two_weight=options.fix_missed_two_weight,
        fix_visitor_side=options.fix_visitor_side,
    )
    csv_options = {name: getattr(options, name) for name in _CSV_SWITCHES}
    reports = run_reports(
        build_session(), options.path, options.player, rules, **csv_options
    )
    drilldown = (
        [(f"Clutch plays of {options.player}", reports.player)]
        if options.player
        else []
    )
    for title, report in [
        *drilldown,
        ("Best scores within a season phase", reports.phase),
        ("Best players overall", reports.overall),
    ]:
        print(title)
        report.show(100, truncate=False)
    print(
        f"Rows read: {reports.rows_read}. Unreadable margins: {reports.unreadable_margins}."
    )
    if options.export:
        write_scores_csv(reports.scores, options.export)


def _run_job(options: argparse.Namespace) -> None:
    result = jobs()[options.job](build_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    print("\n".join(f"{name:30}{inspect.getdoc(job)}" for name, job in jobs().items()))
