"""Ingest, clean, enrich, publish and profile a music catalogue.

A LOCATION is one of:
  PATH                 Parquet files, or a Parquet output in that folder
  csv:PATH             CSV files, each starting with its header
  json:PATH            JSON files with one row per line
  table:DATABASE.NAME  a table in Spark's catalog
  jdbc:DATABASE.NAME   a table in the database of the spark.tunemill.database.DATABASE.* settings
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tunemill.errors import SettingsError, TunemillError
from tunemill.plans.etl.changes import compare_refreshes
from tunemill.plans.etl.extract import seed_awards
from tunemill.plans.etl.plain_files import (
    CASE_SETTING,
    CsvLoad,
    load_with_inferred_schema,
    compute_column_stats,
    read_track_files,
)
from tunemill.plans.etl.publish import Targets
from tunemill.plans.etl.refresh import FullRefresh, Sources
from tunemill.registry import QUERIES
from tunemill.session import command_session, clone_session
from tunemill.sources.csv_files import CsvFiles
from tunemill.sources.csv_records import TRACK_LAYOUT
from tunemill.sources.locations import resolve_source, resolve_target
from tunemill.sources.stored import StoredTable
from tunemill.sources.tables import Target


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunemill").setLevel(logging.INFO)
    try:
        args.run(args)
    except (TunemillError, AnalysisException) as error:
        print(f"tunemill: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tunemill",
        description=__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the queries").set_defaults(run=_list_queries)

    query = commands.add_parser("query", help="run one query on a data folder")
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "options", nargs="*", metavar="KEY=VALUE", help="options of the query"
    )
    query.add_argument("--data", required=True, metavar="FOLDER")
    query.add_argument(
        "--out", metavar="FOLDER", help="store the result instead of previewing it"
    )
    query.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    query.set_defaults(run=_run_query)

    seed = commands.add_parser(
        "seed", help="load award CSV records into the awards table"
    )
    seed.add_argument("--records", required=True, metavar="LOCATION")
    seed.set_defaults(run=_run_seed)

    refresh = commands.add_parser("refresh", help="run or resume the full refresh")
    for source in ("tracks", "awards", "artist-pages", "artist-details"):
        refresh.add_argument(f"--{source}", required=True, metavar="LOCATION")
    refresh.add_argument(
        "--run-id", required=True, help="use an earlier run's id to resume it"
    )
    refresh.add_argument(
        "--track-fields", metavar="DDL", help="types to use, not to infer"
    )
    refresh.add_argument(
        "--split-awards-by",
        default="year",
        metavar="COLUMN",
        help="spreads a JDBC read over tasks",
    )
    refresh.add_argument(
        "--export", metavar="FOLDER", help="default: export_csv under --out"
    )
    refresh.set_defaults(run=_run_refresh)

    load = commands.add_parser(
        "load", help="load any CSV files into a table of inferred types"
    )
    load.set_defaults(run=_load)
    tracks = commands.add_parser(
        "tracks", help="read track CSV files whose columns vary"
    )
    tracks.set_defaults(run=_tracks)
    for job in (load, tracks):
        job.add_argument(
            "--files", required=True, metavar="PATH", help="a file, folder or glob"
        )

    compare = commands.add_parser(
        "compare", help="list the changes between two enriched tables"
    )
    for table in ("old", "new", "table"):
        compare.add_argument(f"--{table}", required=True, metavar="LOCATION")
    compare.add_argument(
        "--out", required=True, metavar="FOLDER", help="for the sums per track"
    )
    compare.set_defaults(run=_run_compare)

    for job in (seed, refresh, load, tracks):
        job.add_argument(
            "--table", required=True, metavar="LOCATION", help="the table to replace"
        )
        job.add_argument(
            "--out", required=True, metavar="FOLDER", help="for all other outputs"
        )
        job.add_argument(
            "--strict", action="store_true", help="fail on a bad CSV record"
        )
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    entries = []
    for name, query in QUERIES.items():
        options = "".join(f" [{key}=]" for key in _get_query_defaults(name))
        entries.append(
            f"{name}{options}\n    {inspect.getdoc(query).splitlines()[0]}\n"
        )
    sys.stdout.write("".join(entries))


def _run_query(args: argparse.Namespace) -> None:
    options = dict(_parse_option(args.name, option) for option in args.options)
    spark = command_session()
    result_df = QUERIES[args.name](spark, args.data, **options)
    if args.out:
        StoredTable(spark, args.out, args.format).replace(result_df)
    else:
        result_df.show()


def _get_query_defaults(name: str) -> dict[str, Any]:
    """Return a query's keyword-only options and their default values."""
    return QUERIES[name].__kwdefaults__ or {}


def _parse_option(name: str, text: str) -> tuple[str, Any]:
    key, _, value = text.partition("=")
    defaults = _get_query_defaults(name)
    if key not in defaults or not value:
        valid_options = ", ".join(f"{key}=VALUE" for key in defaults) or "no options"
        raise SettingsError(f"{name} takes {valid_options}")
    if defaults[key] is None:
        return key, value
    try:
        return key, json.loads(value.lower())
    except ValueError:
        raise SettingsError(
            f"{key} needs a value like {json.dumps(defaults[key])}"
        ) from None


def _run_seed(args: argparse.Namespace) -> None:
    spark = command_session()
    records = resolve_source(spark, args.records, is_delivery=True)
    rejects = StoredTable(spark, f"{args.out}/bad_award_records")
    seed_awards(records, _table(spark, args), rejects, strict=args.strict)


def _load(args: argparse.Namespace) -> None:
    spark = clone_session(command_session(), {CASE_SETTING: "true"})
    table = _table(spark, args)
    rejects = StoredTable(spark, f"{args.out}/broken_lines")
    load_with_inferred_schema(
        [CsvLoad(CsvFiles(spark, args.files), table, rejects)], strict=args.strict
    )
    loaded_df = table.read()
    compute_column_stats(loaded_df).show(len(loaded_df.columns), truncate=False)


def _tracks(args: argparse.Namespace) -> None:
    spark = command_session()
    rejects = StoredTable(spark, f"{args.out}/bad_track_records")
    read_track_files(
        CsvFiles(spark, args.files), _table(spark, args), rejects, strict=args.strict
    )


def _run_compare(args: argparse.Namespace) -> None:
    spark = command_session()
    old = resolve_source(spark, args.old)
    new = resolve_source(spark, args.new)
    changes = compare_refreshes(old, new, _table(spark, args))
    StoredTable(spark, f"{args.out}/changed_tracks").replace(changes.per_track)


def _table(spark: SparkSession, args: argparse.Namespace) -> Target:
    return resolve_target(spark, args.table, f"{args.out}/warehouse")


def _run_refresh(args: argparse.Namespace) -> None:
    spark = command_session()
    layout = (
        TRACK_LAYOUT.with_fields(args.track_fields)
        if args.track_fields
        else TRACK_LAYOUT
    )
    sources = Sources(
        track_records=resolve_source(spark, args.tracks, is_delivery=True),
        awards=resolve_source(spark, args.awards, split_by=args.split_awards_by),
        artist_pages=resolve_source(spark, args.artist_pages),
        artist_details=resolve_source(spark, args.artist_details),
        track_layout=layout,
    )
    targets = Targets(
        table=_table(spark, args),
        analysis_csv=StoredTable(spark, f"{args.out}/analysis_csv", "csv"),
        export_csv=StoredTable(spark, args.export or f"{args.out}/export_csv", "csv"),
    )
    FullRefresh(
        spark, sources, targets, f"{args.out}/runs/{args.run_id}", args.strict
    ).run()
