"""Build, query and maintain a music data lake."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlake.plans import cloud_lake, ingest, local_lake, maintenance, star_lake
from playlake.plans.common import SONG_PARTITION_COLUMNS
from playlake.quality import stored
from playlake.registry import all_queries
from playlake.sources.lake import Lake


def _run_star_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return star_lake.key_counts(
        star_lake.lake_job(
            spark, args.input_root, args.lake, args.run_id, args.songs_by
        )
    )


def _run_local_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return local_lake.report(
        local_lake.lake_job(spark, args.song_dir, args.log_dir, args.lake)
    )


def _run_cloud_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return cloud_lake.report(
        cloud_lake.lake_job(spark, args.input_uri, args.lake, args.song_pattern)
    )


def _ingest_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return ingest.ingest_logs(spark, args.log_dir, args.lake).read("bad_lines")


def _validate_songs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        ingest.validate_songs(spark, args.song_dir, args.lake)
        .read("bad_song_files")
        .select("path", "verdict")
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return maintenance.compact(Lake(spark, args.lake), args.table, args.partition_by)


def _check_key_integrity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stored.check_referential_integrity(Lake(spark, args.lake))


def _report_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return stored.build_file_report(Lake(spark, args.lake))


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Lake(spark, args.lake).sql(args.statement)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return all_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlake", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; repeatable",
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    star_parser = add_command(
        "star",
        _run_star_lake,
        "rebuild the star schema from song-data/ and log-data/",
        "input_root",
        "lake",
    )
    star_parser.add_argument(
        "--run-id", help="repeat a stopped run's id to keep the tables it finished"
    )
    star_parser.add_argument(
        "--songs-by",
        nargs="*",
        default=SONG_PARTITION_COLUMNS,
        help="the columns by which songs are filed",
    )
    add_command(
        "local",
        _run_local_lake,
        "rebuild the layout of sorted, distinct rows",
        "song_dir",
        "log_dir",
        "lake",
    )
    cloud_parser = add_command(
        "cloud",
        _run_cloud_lake,
        "rebuild the layout that matches on titles alone",
        "input_uri",
        "lake",
    )
    cloud_parser.add_argument(
        "--song-pattern", help="read one shard only, such as song-data/A/A/A/*.json"
    )
    add_command(
        "ingest-logs",
        _ingest_logs,
        "load JSON logs and show the lines set aside",
        "log_dir",
        "lake",
    )
    add_command(
        "validate-songs",
        _validate_songs,
        "load song files and show those set aside",
        "song_dir",
        "lake",
    )
    compact_parser = add_command(
        "compact", _compact, "rewrite a table into fewer, larger files", "lake", "table"
    )
    compact_parser.add_argument("partition_by", nargs="*")
    add_command(
        "check",
        _check_key_integrity,
        "check that a star's fact joins its dimensions",
        "lake",
    )
    add_command(
        "files",
        _report_files,
        "count each table's folders, files, rows and bytes",
        "lake",
    )
    add_command(
        "sql", _run_sql, "answer a statement over a lake's tables", "lake", "statement"
    )
    query_parser = add_command(
        "query", _run_query, "run a ready-made query on delivered Parquet tables"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    add_command("list", None, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark_conf = {"spark.ui.enabled": "false"} | dict(
        setting.split("=", 1) for setting in args.conf
    )
    result = args.run(
        SparkSession.builder.appName("playlake").config(map=spark_conf).getOrCreate(),
        args,
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
