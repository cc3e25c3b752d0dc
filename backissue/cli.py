"""Copy a news archive out of a JSON content API, keep it fresh and analyse it."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import SparkSession

from backissue.jobs import articles, cycle, database, exports, link_log, links, rubrics
from backissue.jobs.publishing import FAILED, Report
from backissue.plans.catalog import discover_queries
from backissue.session import build_session
from backissue.sources.api import ContentApi
from backissue.sources.archive import Archive
from backissue.sources.database import Database
from backissue.sources.dataset import Dataset
from backissue.sources.feeds import LandedFeed, LiveFeed
from backissue.streaming.articles import ArticleMerge, NewArticleQueue
from backissue.streaming.job import STATE_PARTITIONS
from backissue.streaming.listings import FetchLag, LinkSightings
from backissue.streaming.monitors import FetchHealth, LoadSessions

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], list[Report] | None]

_API_SETTINGS = (
    "article_timeout_ms",
    "listing_timeout_ms",
    "concurrency",
    "batch_pause_ms",
    "batch_size",
)

_STREAM_FACTORIES = {
    "new-articles": lambda data, output: NewArticleQueue(
        data, output, data.read("articles")
    ),
    "article-merge": lambda data, output: ArticleMerge(
        data, output, data.parts("articles")
    ),
    "link-sightings": LinkSightings,
    "fetch-health": FetchHealth,
    "load-sessions": LoadSessions,
    "fetch-lag": lambda data, output: FetchLag(data, output, data.read("articles")),
}

# Each export with the tables that it is given.
_EXPORTS = {
    "search-documents": (
        exports.export_search_documents,
        ["articles", "rubrics_objects"],
    ),
    "typed-articles": (exports.export_typed_articles, ["articles"]),
    "entry-tables": (exports.export_entry_tables, ["articles"]),
    "reach-sketches": (exports.store_reach_sketches, ["listing_responses"]),
    "keyed-links": (links.build_keyed_links, ["rubrics_objects"]),
    "link-log": (link_log.extend_link_log, ["listing_responses"]),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and print its reports as JSON lines. Returns 1 if any stage failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("backissue").setLevel(logging.INFO)
    reports = (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or []
    )
    for report in reports:
        print(json.dumps(asdict(report)))
    return int(any(report.outcome == FAILED for report in reports))


def _rubrics(spark: SparkSession, options: Options) -> list[Report]:
    """Replace the rubrics with the live taxonomy, or with the newest valid landed one."""
    archive, data = _open_storage(spark, options)
    if feed := _create_live_feed(spark, options):
        responses = feed.taxonomy(cycle.next_cycle_id(archive, feed))
    else:
        responses = data.read("taxonomy_responses")
    return [rubrics.refresh_rubrics(archive, responses, link_roots=options.link_roots)]


def _links(spark: SparkSession, options: Options) -> list[Report]:
    """Replace the links with the live listings, or with the newest landed ones."""
    archive, data = _open_storage(spark, options)
    if feed := _create_live_feed(spark, options):
        responses = feed.listings(
            cycle.next_cycle_id(archive, feed), archive.rubrics.keys()
        )
    else:
        responses = data.read("listing_responses")
    if options.keep_failed:
        return [links.refresh_sound_rubrics(archive, responses)[0]]
    return [links.refresh_links(archive, responses)]


def _articles(spark: SparkSession, options: Options) -> list[Report]:
    """Queue newly linked articles and load the pending ones, live or from landed responses."""
    archive, data = _open_storage(spark, options)
    if feed := _create_live_feed(spark, options):
        return [
            articles.load_articles(archive, feed, cycle.next_cycle_id(archive, feed))
        ]
    return [articles.load_articles(archive, LandedFeed(data))]


def _load(spark: SparkSession, options: Options) -> list[Report]:
    """Fill all three tables from the newest usable landed responses."""
    return cycle.load_newest(*_open_storage(spark, options))


def _cycles(spark: SparkSession, options: Options) -> list[Report]:
    """Run each landed cycle that has not been run yet."""
    return cycle.run_landed_cycles(*_open_storage(spark, options))


def _poll(spark: SparkSession, options: Options) -> None:
    """Refresh all three tables from the live API, cycle after cycle."""
    archive, _ = _open_storage(spark, options)
    push = (
        partial(database.push, archive, _create_database(spark, options))
        if options.jdbc_url
        else None
    )
    cycle.poll(
        archive,
        _create_live_feed(spark, options),
        options.pause_seconds,
        options.cycles,
        push,
    )


def _retry(spark: SparkSession, options: Options) -> list[Report]:
    """Repair the failed articles that have a good landed response."""
    archive, data = _open_storage(spark, options)
    return [articles.retry_failed(archive.articles, data.read("article_responses"))[0]]


def _requeue(spark: SparkSession, options: Options) -> list[Report]:
    """Make the failed articles pending, so that the next poll requests them again."""
    archive, _ = _open_storage(spark, options)
    return [articles.requeue_failed(archive.articles)]


def _upsert(spark: SparkSession, options: Options) -> list[Report]:
    """Take in edited and unseen articles from landed responses."""
    archive, data = _open_storage(spark, options)
    return [
        articles.upsert_modified(archive.articles, data.read("article_responses"))[0]
    ]


def _pull(spark: SparkSession, options: Options) -> list[Report]:
    """Replace the three tables with those of a database."""
    return database.pull(
        _create_database(spark, options), _open_storage(spark, options)[0]
    )


def _push(spark: SparkSession, options: Options) -> list[Report]:
    """Write the rubrics, the links and the changed articles to a database."""
    return database.push(
        _open_storage(spark, options)[0], _create_database(spark, options)
    )


def _folders(spark: SparkSession, options: Options) -> None:
    """List each table's live folders, and the unused ones that may be deleted."""
    archive, _ = _open_storage(spark, options)
    for name, table in archive.tables.items():
        if options.compact:
            table.compact()
        live = table.addresses(*table.version().parts)
        print(
            json.dumps({"table": name, "live": live, "unused": table.unused_folders()})
        )


def _export(spark: SparkSession, options: Options) -> None:
    """Write a derived table."""
    export, tables = _EXPORTS[options.name]
    export(*map(Dataset(spark, options.data).read, tables), options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Follow the files that land and keep a table up to date."""
    job = _STREAM_FACTORIES[options.name](Dataset(spark, options.data), options.output)
    job.start(options.interval_seconds, options.state_partitions).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query; show its first rows, or write them all."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _open_storage(spark: SparkSession, options: Options) -> tuple[Archive, Dataset]:
    data = Dataset(spark, options.data)
    archive = Archive(spark, options.archive or options.data)
    archive.adopt(data, *archive.tables)
    return archive, data


def _create_live_feed(spark: SparkSession, options: Options) -> LiveFeed | None:
    if options.base_url is None:
        return None
    api = ContentApi(
        options.base_url, **{name: getattr(options, name) for name in _API_SETTINGS}
    )
    return LiveFeed(spark, options.data, api)


def _create_database(spark: SparkSession, options: Options) -> Database:
    variables = {"user": "BACKISSUE_DB_USER", "password": "BACKISSUE_DB_PASSWORD"}
    login = {
        name: os.environ[source]
        for name, source in variables.items()
        if source in os.environ
    }
    return Database(spark, options.jdbc_url, login, options.connections)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="backissue", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, on_archive: bool = True) -> argparse.ArgumentParser:
        summary = command.__doc__
        name = command.__name__.lstrip("_")
        added = commands.add_parser(name, help=summary, description=summary)
        added.set_defaults(command=command)
        added.add_argument(
            "--data", required=True, help="folder of the tables and response logs"
        )
        if on_archive:
            added.add_argument(
                "--archive", help="where to keep the tables (default: --data)"
            )
        return added

    def add_live(command: Command, required: bool = False) -> argparse.ArgumentParser:
        added = add(command)
        added.add_argument(
            "--base-url", required=required, help="the live API, behind any proxy"
        )
        for setting in _API_SETTINGS:
            _add_int_option(added, setting, getattr(ContentApi, setting))
        return added

    poll = add_live(_poll, required=True)
    _add_int_option(poll, "pause_seconds", cycle.PAUSE_SECONDS)
    poll.add_argument(
        "--cycles", type=int, help="stop after this many (default: never)"
    )

    add_live(_rubrics).add_argument(
        "--link-roots",
        action="store_true",
        help="give a root's children its real id as parent",
    )
    add_live(_links).add_argument(
        "--keep-failed",
        action="store_true",
        help="keep the links of rubrics whose listing failed",
    )
    add_live(_articles)
    for command in (_load, _cycles, _retry, _requeue, _upsert):
        add(command)
    for transfer in (add(_pull), add(_push), poll):
        transfer.add_argument(
            "--jdbc-url", required=transfer is not poll, help="the database"
        )
        _add_int_option(transfer, "connections", 8)
    add(_folders).add_argument(
        "--compact", action="store_true", help="first rewrite each table as one folder"
    )

    export = add(_export, on_archive=False)
    export.add_argument("name", choices=_EXPORTS)
    export.add_argument("--output", required=True)

    stream = add(_stream, on_archive=False)
    stream.add_argument("name", choices=_STREAM_FACTORIES)
    stream.add_argument(
        "--output", required=True, help="folder for the table and the checkpoint"
    )
    stream.add_argument(
        "--interval-seconds", type=float, help="default: catch up once and stop"
    )
    _add_int_option(stream, "state_partitions", STATE_PARTITIONS)

    queries = discover_queries()
    summaries = (
        f"{name}\n    {inspect.getdoc(q).splitlines()[0]}"
        for name, q in queries.items()
    )
    query = add(_query, on_archive=False)
    query.epilog, query.formatter_class = (
        "\n".join(summaries),
        argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="NAME")
    query.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _add_int_option(parser: argparse.ArgumentParser, name: str, default: int) -> None:
    option = "--" + name.replace("_", "-")
    parser.add_argument(option, type=int, default=default, help="default: %(default)s")
