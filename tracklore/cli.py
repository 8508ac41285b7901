"""Command-line interface: ``python -m tracklore <command>``, also usable through ``spark-submit``."""

import argparse
import logging
import pkgutil
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tracklore import schemas
from tracklore.jobs import analysis, plain_sources, upkeep
from tracklore.jobs.daily import DailyJob
from tracklore.jobs.merged_table import MergedTable
from tracklore.jobs.runs import build_stage_report
from tracklore.models import award_wins, genres, popularity, sound
from tracklore.queries.inputs import Inputs
from tracklore.queries.registry import QUERIES
from tracklore.session import build_session
from tracklore.sources.csv_delivery import read_delivery, summarize_delivery
from tracklore.sources.database import Database
from tracklore.sources.lookup import LiveService, LoggedService, LookupService
from tracklore.sources.tables import TableStore, Warehouse, read_source
from tracklore.streaming import cleaning, lookups, updates
from tracklore.streaming.jobs import read_file_stream

_STORE_HELP = "a folder of Parquet tables, or a JDBC URL"
_MAX_DISPLAY_ROWS = 40

_ANALYSES = {"tracks": analysis.analyse_tracks, "awards": analysis.analyse_awards}
_CALL_LOG_TABLES = ["track_responses", "artist_responses"]

# Streaming job name -> (job builder, streaming input tables, function that loads the static inputs).
_STREAMS = {
    "clean-awards": (
        cleaning.award_cleaning,
        ["awards_raw"],
        lambda inputs: [inputs["excluded_categories"]],
    ),
    "clean-tracks": (
        cleaning.track_cleaning,
        ["tracks_raw"],
        lambda inputs: [inputs["genre_map"]],
    ),
    "track-state": (updates.track_state, ["track_updates"], lambda inputs: []),
    "enrich-updates": (
        updates.enriched_updates,
        ["track_updates"],
        lambda inputs: [
            inputs.nominations(),
            inputs["artists_raw"],
            inputs["genre_map"],
        ],
    ),
    "genre-activity": (
        updates.genre_activity,
        ["track_updates"],
        lambda inputs: [inputs["genre_map"]],
    ),
    "artist-discovery": (lookups.artist_discovery, _CALL_LOG_TABLES, lambda inputs: []),
    "lookup-health": (lookups.lookup_health, _CALL_LOG_TABLES, lambda inputs: []),
}

# Model name -> (job that trains, evaluates and saves the model, function that loads its training data).
_MODELS = {
    "popularity": (popularity.train_and_test, Inputs.songs),
    "genres": (genres.train_and_test, Inputs.categorised_songs),
    "award-wins": (award_wins.train_and_test, Inputs.analysis_nominations),
    "sound-clusters": (sound.cluster_songs, Inputs.songs),
}


def _open_store(spark: SparkSession, location: str | None) -> TableStore | None:
    if location is None:
        return None
    return (
        Database(spark, location)
        if location.startswith("jdbc:")
        else Warehouse(spark, location)
    )


def _create_lookup_service(
    spark: SparkSession, args: argparse.Namespace
) -> LookupService | None:
    if args.service:
        call_logs = Warehouse(spark, f"{args.target}/runs/{args.run_id}")
        return LiveService(pkgutil.resolve_name(args.service), call_logs)
    if args.call_logs:
        return LoggedService.from_folder(spark, args.call_logs)
    return None


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rule_tables = ("genre_map", "excluded_categories") if args.rules else ()
    job = DailyJob(
        spark,
        args.catalog,
        args.target,
        awards_store=_open_store(spark, args.awards),
        awards_table=args.awards_table,
        awards_order=args.awards_order,
        lookups=_create_lookup_service(spark, args),
        artist_limit=args.artist_limit,
        merged_store=_open_store(spark, args.publish_to),
        replace_table=args.replace_table,
        **{name: read_source(spark, args.rules, name) for name in rule_tables},
    )
    return build_stage_report(spark, job.run(args.run_id, args.stop_after))


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    summary = summarize_delivery(read_delivery(spark, args.catalog), schemas.CATALOG)
    return summary.orderBy("header_ok", summary.accepted - summary.records, "file_name")


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = f"{args.name}_raw"
    raw_df = _open_store(spark, args.source).read(table, schemas.SOURCE_TABLES[table])
    return _ANALYSES[args.name](raw_df, Warehouse(spark, args.target))


def _run_analyse_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return plain_sources.analyse_csv_sources(
        spark, args.catalog, args.awards, args.target
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = _open_store(spark, args.source)
    target = Warehouse(spark, args.target)
    return plain_sources.merge_plain_sources(
        args.catalog, store, args.awards_order, store, target
    )


def _run_refresh_merged(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inputs = Inputs(spark, args.source)
    sources = (
        inputs["tracks_raw"],
        inputs.nominations(),
        inputs["artists_raw"],
        inputs["genre_map"],
    )
    table = MergedTable(Warehouse(spark, args.target), *sources)
    table.start()
    table.refresh(inputs["track_updates"], inputs["artist_responses"])
    return table.rows().groupBy("outcome").count()


def _run_apply_updates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = upkeep.TrackTable(spark, args.target)
    table.start(read_source(spark, args.source, "tracks_raw"))
    table.catch_up(read_source(spark, args.source, "track_updates"))
    return table.rejected_updates().groupBy("reason").count()


def _run_refresh_profiles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    sources = [
        read_source(spark, args.source, name)
        for name in ("artists_raw", "artist_responses")
    ]
    return (
        upkeep.refresh_profiles(*sources, Warehouse(spark, args.target))
        .groupBy("outcome")
        .count()
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build_job, tables, load_static_inputs = _STREAMS[args.name]
    streams = [
        read_file_stream(spark, f"{args.arrivals}/{name}", schemas.SOURCE_TABLES[name])
        for name in tables
    ]
    job = build_job(
        *streams, *load_static_inputs(Inputs(spark, args.source)), args.target
    )
    if args.every is None:
        return job.catch_up()
    job.start(args.every)
    spark.streams.awaitAnyTermination()
    return job.result()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    train, load_training_data = _MODELS[args.name]
    return train(load_training_data(Inputs(spark, args.source)), args.target)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = QUERIES[args.name](spark, args.source)
    return (
        Warehouse(spark, args.save_to).save(args.name, result)
        if args.save_to
        else result
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracklore", description="Music catalog jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler,
        summary: str,
        choices: Iterable[str] = (),
        **positional_args: str,
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument("name", choices=list(choices))
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    catalog = {"catalog": "folder of delivered CSV files"}
    source = {"source": "folder with the source tables"}
    target = {"target": "folder for the output"}

    daily = add_command(
        "daily",
        _run_daily,
        "merge catalog, awards and artists, and export",
        **catalog,
        **target,
    )
    daily.add_argument(
        "--run-id",
        default=date.today().isoformat(),
        help="repeat an id to resume that run",
    )
    daily.add_argument("--stop-after", metavar="STAGE")
    daily.add_argument("--awards", metavar="STORE", help=_STORE_HELP)
    daily.add_argument("--awards-table", default="awards_raw")
    lookup_group = daily.add_mutually_exclusive_group()
    lookup_group.add_argument(
        "--call-logs", metavar="FOLDER", help="use the calls logged there"
    )
    lookup_group.add_argument(
        "--service", metavar="MODULE:NAME", help="a dict of fetch functions by endpoint"
    )
    daily.add_argument(
        "--artist-limit",
        type=int,
        help="look up only this many artists; the rest get 0 followers",
    )
    daily.add_argument(
        "--rules",
        metavar="FOLDER",
        help="rule tables to use instead of the built-in ones",
    )
    daily.add_argument("--publish-to", metavar="STORE", help=_STORE_HELP)
    daily.add_argument(
        "--replace-table",
        action="store_true",
        help="write merged_data even if it exists",
    )

    merge = add_command(
        "merge",
        _merge,
        "merge plain CSV with stored tables",
        **catalog,
        source=_STORE_HELP,
        **target,
    )
    for job in daily, merge:
        job.add_argument(
            "--awards-order",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="if there is no award_row",
        )

    add_command(
        "validate", _run_validate, "check a CSV delivery, worst files first", **catalog
    )
    add_command(
        "analyse",
        _run_analyse,
        "write all reports on a source",
        _ANALYSES,
        source=_STORE_HELP,
        **target,
    )
    awards = {"awards": "folder of CSV files with the nominations"}
    add_command(
        "analyse-csv",
        _run_analyse_csv,
        "write all reports from plain CSV files",
        **catalog,
        **awards,
        **target,
    )
    add_command(
        "refresh-merged",
        _run_refresh_merged,
        "bring the merged table up to date",
        **source,
        **target,
    )
    add_command(
        "apply-updates",
        _run_apply_updates,
        "merge the update feed into the track table",
        **source,
        **target,
    )
    add_command(
        "refresh-profiles",
        _run_refresh_profiles,
        "upsert fetched artist profiles",
        **source,
        **target,
    )
    add_command(
        "train", _run_train, "train, test and save a model", _MODELS, **source, **target
    )

    arrivals = {
        "arrivals": "folder with one subfolder of Parquet files per followed table"
    }
    stream = add_command(
        "stream",
        _run_stream,
        "follow arriving rows",
        _STREAMS,
        **arrivals,
        **source,
        **target,
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, say every '1 minute'"
    )

    query = add_command("query", _run_query, "run one ready-made query")
    query.add_argument(
        "name",
        choices=sorted(QUERIES),
        metavar="name",
        help="see the command 'queries'",
    )
    query.add_argument("source", help=source["source"])
    query.add_argument(
        "--save-to", metavar="FOLDER", help="also store the result there"
    )
    add_command("queries", None, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in sorted(QUERIES.items()):
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracklore").setLevel(logging.INFO)
    args.run(build_session(), args).show(_MAX_DISPLAY_ROWS, truncate=40)
