"""Command-line entry point for the feature job, run with ``spark-submit`` or ``python -m chartsift``."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chartsift.functions.cleaning import python_cleaner
from chartsift.operators.features import FeatureTables
from chartsift.plans.feature_job import Destination, FeatureRun, run_feature_job
from chartsift.rules import STANDARD_LABEL_RULES, RuleBook
from chartsift.schema import InputError
from chartsift.session import get_session
from chartsift.sources.database import Database, TableExistsError
from chartsift.sources.options import InputOptions
from chartsift.sources.rule_files import (
    read_cleaning_steps,
    read_label_rules,
    read_rules,
)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="chartsift",
        description="Build mental-health feature tables from clinical notes.",
        epilog="@FILE or !FILE reads further arguments from FILE, one per line.",
        fromfile_prefix_chars="@!",
    )
    source_help = (
        "a CSV or SAS file, a folder of them, a Parquet table or a database table"
    )

    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "-i",
        "--index-dataset",
        required=True,
        help=f"notes of the index encounters: {source_help}",
    )
    inputs.add_argument(
        "-s",
        "--historical-dataset",
        required=True,
        help="notes of the year before each of them",
    )
    inputs.add_argument(
        "--in-connection-string",
        metavar="JDBC_URL",
        help="the database that holds input tables",
    )
    inputs.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad record or file; do not set it aside",
    )
    inputs.add_argument(
        "--text-ids",
        action="store_true",
        help="patient and encounter ids in files are not numbers",
    )
    inputs.add_argument(
        "--date-format",
        metavar="PATTERN",
        help="how dates are written, such as ddMMMyyyy",
    )

    rules = parser.add_argument_group("rules")
    rules.add_argument(
        "-r",
        "--regex-file",
        required=True,
        help="tab-separated lines: concept, term, pattern",
    )
    rules.add_argument(
        "--label-file", help="tab-separated lines: concept or term, keyword, label"
    )
    cleaning = rules.add_mutually_exclusive_group()
    cleaning.add_argument(
        "--cleaning-file",
        help="tab-separated lines: exclude or strip, phrase or pattern",
    )
    cleaning.add_argument(
        "--cleaner",
        metavar="MODULE:FUNCTION",
        help="the site's own text-to-text function",
    )
    rules.add_argument(
        "--label-mode",
        choices=("last", "all"),
        default="last",
        help="which labels of a hit count",
    )
    rules.add_argument(
        "--enforce-window",
        action="store_true",
        help="ignore history dated outside its window",
    )

    outputs = parser.add_argument_group("outputs")
    outputs.add_argument(
        "--outpath",
        default=".",
        help="the folder in which each run makes a stamped folder",
    )
    outputs.add_argument(
        "--dont-output-to-csv", action="store_true", help="write no CSV"
    )
    outputs.add_argument(
        "--write-tallies",
        action="store_true",
        help="write what the cleaning did as <dataset>.tsv",
    )
    outputs.add_argument(
        "--include-context",
        type=int,
        default=0,
        metavar="N",
        help="add nlp_regex, with context N",
    )
    outputs.add_argument(
        "--out-connection-string",
        metavar="JDBC_URL",
        help="a database to publish the tables to",
    )
    outputs.add_argument(
        "--overwrite", action="store_true", help="replace database tables that exist"
    )
    for table in FeatureTables._fields:
        option = f"--{table.replace('_', '-')}-table"
        outputs.add_argument(
            option, dest=table, metavar="NAME", help=f"default: {table}_<stamp>"
        )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> FeatureRun:
    """Run the feature job with the parsed command-line arguments."""
    book = RuleBook(
        rules=read_rules(spark, args.regex_file),
        label_rules=(
            read_label_rules(spark, args.label_file)
            if args.label_file
            else STANDARD_LABEL_RULES
        ),
        cleaning=(
            read_cleaning_steps(spark, args.cleaning_file) if args.cleaning_file else ()
        ),
        cleaner=(
            python_cleaner(pkgutil.resolve_name(args.cleaner)) if args.cleaner else None
        ),
    )
    destination = Destination(
        outpath=args.outpath,
        csv=not args.dont_output_to_csv,
        database=(
            Database(args.out_connection_string) if args.out_connection_string else None
        ),
        table_names={
            table: name
            for table in FeatureTables._fields
            if (name := getattr(args, table))
        },
        overwrite=args.overwrite,
        tally_files=args.write_tallies,
    )
    return run_feature_job(
        spark,
        args.index_dataset,
        args.historical_dataset,
        book,
        destination,
        source_database=(
            Database(args.in_connection_string) if args.in_connection_string else None
        ),
        input_options=InputOptions(args.strict, args.text_ids, args.date_format),
        context=args.include_context,
        label_mode=args.label_mode,
        enforce_window=args.enforce_window,
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartsift").setLevel(logging.INFO)
    try:
        run_command(get_session(), args)
    except (InputError, TableExistsError) as error:
        raise SystemExit(f"chartsift: {error}") from None
