"""The command line: ``python -m meetmill WORKSPACE COMMAND ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from meetmill.functions.stemming import Stemming
from meetmill.operators import artifacts, integrity, listing, manifest, raw_fields
from meetmill.operators.keys import FewKeys
from meetmill.operators.search import Clause
from meetmill.plans import (
    catalog,
    extracting,
    importing,
    maintenance,
    processing,
    reporting,
)
from meetmill.plans.processing import Workspace
from meetmill.plans.searching import search_store
from meetmill.schemas import RAW_DOCUMENTS
from meetmill.session import build_session, materialize
from meetmill.sources import inputs
from meetmill.sources.exports import EXPORT_FORMATS
from meetmill.sources.parquet import read_call_tables
from meetmill.sources.whole_files import list_files
from meetmill.streaming.arrivals import read_file_stream
from meetmill.streaming.downloads import WatchedFolder, load_downloads
from meetmill.streaming.loading import start_loading

Options = argparse.Namespace
Command = Callable[[Workspace, Options], DataFrame | None]


def _read_downloads(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = materialize(list_files(spark, folder, recursive=True), "downloads")
    return inputs.read_pages(
        spark, folder, listing=files
    ), inputs.read_transcription_files(spark, folder, files)


def _process(workspace: Workspace, options: Options) -> DataFrame:
    """Turn the manifest's unprocessed calls in a download folder into documents and table rows."""
    spark = workspace.store.spark
    outcomes = processing.process_calls(
        workspace,
        inputs.read_manifest(spark, options.manifest),
        *_read_downloads(spark, options.downloads),
        options.now,
        options.slices,
        require_media=False,
        summaries=spark.read.parquet(options.summaries) if options.summaries else None,
        with_texts=options.texts,
    )
    return outcomes.groupBy("outcome", "error", "loaded").count()


def _documents(workspace: Workspace, options: Options) -> None:
    """Write each processed call's document to a _final.json file of its own, in a new folder."""
    print(
        extracting.save_document_files(
            workspace.outputs.read("documents"), options.folder
        ),
        "files written",
    )


def _texts(workspace: Workspace, options: Options) -> None:
    """Print the readable outputs of a call that was processed with --texts."""
    for row in processing.read_texts(workspace, FewKeys([options.call_id])).collect():
        print(*filter(None, (row[kind] for kind in processing.TEXT_KINDS)), sep="\n\n")


def _recover(workspace: Workspace, options: Options) -> DataFrame:
    """Load the calls that are logged as processed but are missing from the tables."""
    outcomes = processing.recover_calls(
        workspace,
        *_read_downloads(workspace.store.spark, options.downloads),
        options.now,
    )
    return outcomes.groupBy("outcome", "reason").count()


def _progress(workspace: Workspace, options: Options) -> DataFrame:
    """Show how far the manifest's calls have come."""
    listed = inputs.read_manifest(workspace.store.spark, options.manifest)
    return manifest.progress_report(listed, workspace.progress.read())


def _audit(workspace: Workspace, options: Options) -> DataFrame:
    """Show what cleaning up a download folder would free. Nothing is deleted."""
    return artifacts.reclaimable_totals(
        list_files(workspace.store.spark, options.downloads, recursive=True)
    )


def _preview(workspace: Workspace, options: Options) -> DataFrame:
    """Show a line for each document that an import of the folder would read."""
    return importing.preview_folder(workspace.store.spark, options.folder).orderBy(
        "load_seq"
    )


def _import(workspace: Workspace, options: Options) -> None:
    """Load a folder of _final.json documents."""
    importing.import_folder(
        workspace.store, options.folder, options.now, options.insert_only
    )


def _follow(workspace: Workspace, options: Options) -> None:
    """Load the deliveries that have arrived in an inbox since the last run, or keep doing so."""
    deliveries = read_file_stream(
        workspace.store.spark, options.inbox, RAW_DOCUMENTS, options.format
    )
    start_loading(
        deliveries,
        workspace.store.root,
        workspace.store.tables(),
        interval=options.every,
    ).awaitTermination()


def _watch(workspace: Workspace, options: Options) -> DataFrame:
    """Load the _final.json files that have appeared in a download folder since the last run, or keep doing so."""
    store = workspace.store
    min_age = timedelta(seconds=options.min_age)
    folder = WatchedFolder(
        store.spark,
        options.downloads,
        min_age=min_age,
        reload_changed=options.reload_changed,
    )
    return (
        load_downloads(folder, store.root, store.tables(), options.every)
        .groupBy("outcome", "reason")
        .count()
    )


def _calls(workspace: Workspace, options: Options) -> DataFrame:
    """List the calls with some ids or between two dates, newest first. Only their part of the store is read."""
    store = workspace.store
    calls = (
        store.calls_among(FewKeys(options.ids))
        if options.ids
        else store.calls(derived=True)
    )
    found = listing.filter_by_date_range(calls, options.since, options.until)
    return found.select(*listing.LISTED_COLUMNS).orderBy(*listing.newest_first())


def _fields(workspace: Workspace, options: Options) -> DataFrame:
    """Count calls and minutes by fields of their raw JSON, each given as NAME=PATH, such as stage=$.crm.stage."""
    paths = dict(field.split("=", 1) for field in options.fields)
    return raw_fields.calls_by_raw_fields(workspace.store.calls(derived=True), paths)


def _report(workspace: Workspace, options: Options) -> None:
    """Save the analytics report in a new folder and print it."""
    print(
        reporting.render_text(
            reporting.write_report(
                workspace.store.tables(), options.folder, options.format
            ).first()
        )
    )


def _export(workspace: Workspace, options: Options) -> None:
    """Export the newest calls to a new folder."""
    reporting.export_calls(
        workspace.store.calls(),
        options.folder,
        options.format,
        None if options.all else options.limit,
    )


def _index(workspace: Workspace, options: Options) -> None:
    """Build the search index. Later loads keep it current, and searches match words as it does."""
    workspace.store.build_index(Stemming() if options.stem else None)


def _search(workspace: Workspace, options: Options) -> DataFrame:
    """Find the calls that best match some words."""
    clause = Clause(options.words, options.phrase, options.without)
    return search_store(
        workspace.store, [clause], options.limit, Stemming() if options.stem else None
    )


def _sql(workspace: Workspace, options: Options) -> DataFrame:
    """Run SQL over the tables, the statistics views and calls_summary()."""
    catalog.register_tables(workspace.store.tables())
    return catalog.run_sql(workspace.store.spark, options.statement, options.values)


def _check(workspace: Workspace, options: Options) -> DataFrame:
    """Count the rows that break a key, link or not-null rule."""
    return integrity.violation_counts(
        integrity.violating_rows(workspace.store.tables())
    ).orderBy("table_name", "rule")


def _repair(workspace: Workspace, options: Options) -> DataFrame:
    """Rebuild the child rows of calls whose counts disagree with them."""
    return maintenance.repair_child_rows(workspace.store, options.now)


def _expire(workspace: Workspace, options: Options) -> DataFrame:
    """Remove old calls with their child rows."""
    return maintenance.apply_retention(
        workspace.store, options.now.date(), options.days
    )


def _delete(workspace: Workspace, options: Options) -> DataFrame:
    """Remove calls by id, with their child rows."""
    ids = workspace.store.spark.createDataFrame(
        [(call_id,) for call_id in options.ids], "id long"
    )
    return maintenance.delete_calls(workspace.store, ids)


def _compact(workspace: Workspace, options: Options) -> DataFrame:
    """Rewrite the tables into few ordered files, and optionally publish them in a catalog database."""
    workspace.outputs.fold()
    return maintenance.compact(workspace.store, options.database)


def _publish(workspace: Workspace, options: Options) -> DataFrame:
    """Copy the tables to a catalog database, bucketed by call so that they join without a shuffle."""
    catalog.publish(workspace.store, options.database, options.buckets)
    return catalog.object_row_counts(workspace.store.spark, options.database)


def _sizes(workspace: Workspace, options: Options) -> DataFrame:
    """Show each table's rows and bytes."""
    return maintenance.store_stats(workspace.store)


def _superseded(workspace: Workspace, options: Options) -> None:
    """List the store's folders that are no longer in force and may be deleted."""
    print(
        *workspace.store.superseded_paths(),
        *catalog.superseded_copies(workspace.store),
        sep="\n",
    )


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meetmill",
        description="Turn recorded meetings into tables, reports and search.",
    )
    parser.add_argument(
        "workspace",
        help="folder of the call store, the run outputs and the progress log",
    )
    parser.add_argument(
        "--start-from",
        metavar="FOLDER",
        help="Parquet tables that a new store begins with",
    )
    parser.add_argument(
        "--now",
        type=_instant,
        default=datetime.now(UTC),
        help="run as of this ISO time",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *positional: str) -> Callable[..., argparse.Action]:
        own = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for name in positional:
            own.add_argument(name)
        return own.add_argument

    option = command(_process, "manifest", "downloads")
    option("--slices", type=int, default=1, help="save progress in this many parts")
    option(
        "--summaries",
        metavar="TABLE",
        help="Parquet summaries by call, for the documents",
    )
    option(
        "--texts",
        action="store_true",
        help="also write transcripts, speaker reports and summary cards",
    )
    command(_documents, "folder")
    command(_texts, "call_id")
    command(_recover, "downloads")
    command(_progress, "manifest")
    command(_audit, "downloads")
    command(_preview, "folder")
    option = command(_import, "folder")
    option("--insert-only", action="store_true", help="leave stored calls alone")
    option = command(_follow, "inbox")
    option("--format", choices=("parquet", "json"), default="parquet")
    option(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    option = command(_watch, "downloads")
    option(
        "--every", type=int, metavar="SECONDS", help="keep running, and look this often"
    )
    option(
        "--min-age",
        type=int,
        default=0,
        metavar="SECONDS",
        help="wait until a file has not changed for this long",
    )
    option(
        "--reload-changed",
        action="store_true",
        help="load a file again when its size or time changes",
    )
    option = command(_calls)
    option("ids", nargs="*", type=int)
    option("--since", type=date.fromisoformat, metavar="DATE")
    option("--until", type=date.fromisoformat, metavar="DATE")
    option = command(_fields)
    option("fields", nargs="+", metavar="NAME=PATH")
    option = command(_report, "folder")
    option("--format", choices=reporting.REPORT_FORMATS, default="json")
    option = command(_export, "folder")
    option("--format", choices=EXPORT_FORMATS, default="json")
    option("--limit", type=int, default=reporting.DEFAULT_EXPORT_LIMIT)
    option("--all", action="store_true", help="export every call")
    option = command(_index)
    option(
        "--stem",
        action="store_true",
        help="index stems, so that verb forms and derived words match",
    )
    option = command(_search)
    option("words", nargs="*")
    option("--phrase", action="append", default=[])
    option("--without", action="append", default=[])
    option("--stem", action="store_true", help="match verb forms and derived words too")
    option("--limit", type=int, default=20)
    option = command(_sql, "statement")
    option("values", nargs="*", help="bound to the statement's ? markers")
    command(_check)
    command(_repair)
    option = command(_expire)
    option("--days", type=int, default=365, help="how long calls are kept")
    option = command(_delete)
    option("ids", nargs="+", type=int)
    option = command(_compact)
    option("--database")
    option = command(_publish, "database")
    option("--buckets", type=int)
    command(_sizes)
    command(_superseded)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("meetmill").setLevel(logging.INFO)
    spark = build_session()
    initial = (
        read_call_tables(spark, options.start_from) if options.start_from else None
    )
    result = options.run(
        processing.open_workspace(spark, options.workspace, initial), options
    )
    if result is not None:
        result.show(options.show, truncate=False)
