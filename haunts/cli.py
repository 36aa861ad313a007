"""Friend suggestions from venue check-ins. Each command runs one job."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from haunts.jobs import backlog, layout, load, maintain
from haunts.jobs.archive import TARGET_FILE_BYTES, Archiver
from haunts.jobs.export import (
    SERVING_TABLES,
    SinkTarget,
    Target,
    exported_snapshots,
    open_target,
    publish,
)
from haunts.operators import serving
from haunts.operators.messages import encode_checkins
from haunts.plans.listing import all_queries
from haunts.session import build_session
from haunts.sources.catalog import (
    CHECKINS,
    OFFSETS,
    USER_COUNT,
    USER_FRIEND,
    attach_tables,
)
from haunts.sources.store import Store
from haunts.sources.tables import SCHEMAS, stream_files
from haunts.sources.topics import MessageSource, Topics, open_topics
from haunts.streaming import activity, counting, ingest, ranked, service
from haunts.streaming.batches import BATCH_SECONDS, applied_inbox_files
from haunts.streaming.start import EARLIEST, NEWEST, with_starting_offsets

SOURCE_URI_HELP = (
    "kafka://host:port[?option=value&...], text:<folder> or a Parquet message log"
)
START_HELP = "where the first run begins: earliest, newest or group:<name> (default: %(default)s)"
TABLES_BY_NAME = {table.name: table for table in SERVING_TABLES}

# A command's options are derived from its function signature. Options without a default are required.
OPTIONS = {
    "source": {"type": open_topics, "help": f"where the topics are: {SOURCE_URI_HELP}"},
    "target": {
        "type": open_topics,
        "help": f"where to send messages: {SOURCE_URI_HELP}",
    },
    "topics": {"default": None, "help": "comma-separated topic names (default: all)"},
    "start": {"default": NEWEST, "help": START_HELP},
    "targets": {
        "nargs": "*",
        "type": open_target,
        "default": [],
        "help": "where to keep the serving tables current: folders, or sink:<format>?table={table}&<option>=<value>",
    },
    "topic": {"help": "the topic to send to"},
    "pair_topic": {
        "default": counting.PAIR_TOPIC,
        "help": "the topic between the stages (default: %(default)s)",
    },
    "group": {"help": "the consumer group whose offsets are followed"},
    "store": {"help": "the store's folder"},
    "history_folder": {"help": "a folder of files with one JSON check-in per line"},
    "folder": {"help": "the folder to write to"},
    "data_dir": {"help": "a folder of <table>.parquet"},
    "visits_path": {"help": "a Parquet file or folder of decoded visits"},
    "lookups_path": {"help": "a Parquet file or folder of requests"},
    "cutoff": {"help": "a date or time in UTC, such as 2024-02-01"},
    "interval": {
        "type": float,
        "default": BATCH_SECONDS,
        "help": "seconds per micro-batch (default: %(default)s)",
    },
    "file_limit": {
        "type": int,
        "default": None,
        "help": "stop after delivering this many files",
    },
    "file_bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "start a new file at this size (default: %(default)s)",
    },
    "keep_open": {
        "action": "store_true",
        "default": False,
        "help": "leave unfilled files for the next run to fill",
    },
    "batch": {"help": "a name for this delivery; a folder takes each name only once"},
    "table": {"choices": list(TABLES_BY_NAME)},
    "sink_format": {
        "help": "a Spark data source, such as org.apache.spark.sql.cassandra"
    },
    "sink_options": {
        "nargs": "*",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "that data source's options",
    },
    "rename": {
        "nargs": "*",
        "default": [],
        "metavar": "COLUMN=NAME",
        "help": "other names for columns",
    },
    "userid": {"type": int},
    "friendid": {"type": int},
    "venueid": {"type": int},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {
        "default": None,
        "help": "a new Parquet folder for the result (default: print JSON lines)",
    },
    "model_dir": {
        "default": None,
        "help": "apply the model saved here, or learn one and save it here",
    },
    "figures": {
        "choices": list(activity.VISIT_TRACKERS),
        "help": "what to keep current",
    },
}


def attach(store: Store, data_dir: str) -> None:
    """Initialize a new store from the tables in a data directory, without copying them."""
    if store.snapshot().version:
        raise SystemExit(f"{store.root} already holds a store")
    attach_tables(store, data_dir, *SERVING_TABLES, OFFSETS)


def merge(
    spark: SparkSession, visits_path: str, store: Store, targets: list[Target]
) -> None:
    """Merge a batch of visits into the check-ins and counts. The result matches a full recount."""
    load.merge_visits(_read_visits(spark, visits_path), store, targets)


def expire(
    spark: SparkSession,
    visits_path: str,
    store: Store,
    cutoff: str,
    targets: list[Target],
) -> None:
    """Delete check-ins with no matching visit since the cutoff, and decrement the counts."""
    maintain.expire_checkins(_read_visits(spark, visits_path), store, cutoff, targets)


def archive(
    source: Topics,
    topics: str | None,
    group: str,
    folder: str,
    store: Store,
    file_limit: int | None,
    file_bytes: int,
) -> None:
    """Archive messages past a consumer group's offsets as text files, and print a summary per partition."""
    _print_json_lines(
        Archiver(store, group, folder, file_limit, file_bytes).catch_up(source, topics)
    )


def archive_stream(
    source: MessageSource,
    topics: str | None,
    group: str,
    folder: str,
    store: Store,
    file_limit: int | None,
    file_bytes: int,
    interval: float | None,
    keep_open: bool,
) -> None:
    """Continuously archive topics as text files."""
    ingest.archive_stream(
        source,
        topics,
        Archiver(store, group, folder, file_limit, file_bytes),
        interval,
        keep_open,
    )


def replay(
    spark: SparkSession, visits_path: str, target: Topics, topic: str, batch: str
) -> None:
    """Replay stored visits to a topic as keyed JSON messages."""
    target.publish(encode_checkins(_read_visits(spark, visits_path)), topic, batch)


def export(
    store: Store,
    table: str,
    sink_format: str,
    sink_options: list[str],
    rename: list[str],
) -> None:
    """Write a table's changes since its last export to a serving database or any other Spark sink."""
    options, column_mapping = (
        dict(entry.split("=", 1) for entry in entries)
        for entries in (sink_options, rename)
    )
    publish(
        store,
        [SinkTarget(sink_format, options, column_mapping)],
        [TABLES_BY_NAME[table]],
    )


def serve(
    source: MessageSource,
    topics: str | None,
    lookups_path: str,
    store: Store,
    interval: float | None,
    targets: list[Target],
) -> None:
    """Count check-ins and serve point-in-time friend lookups from a file stream of requests."""
    lookups = stream_files(store.spark, lookups_path, "parquet", SCHEMAS["lookups"])
    service.serve_friends(source, topics, lookups, store, interval, targets)


def watch(
    spark: SparkSession,
    figures: str,
    visits_path: str,
    store: Store,
    interval: float | None,
) -> None:
    """Continuously update activity metrics from a file stream of visits."""
    activity.VISIT_TRACKERS[figures](
        stream_files(spark, visits_path, "parquet", SCHEMAS["visits"]), store, interval
    )


def friends(store: Store, userid: int) -> None:
    """Print one user's three suggested friends."""
    _print_json_lines(serving.friends_of(store.read(USER_COUNT, userid=userid), userid))


def pair(store: Store, userid: int, friendid: int) -> None:
    """Print the stored count for a pair of users."""
    _print_json_lines(
        serving.count_of(store.read(USER_FRIEND, userid=userid), userid, friendid)
    )


def visitors(store: Store, venueid: int) -> None:
    """Print one venue's visitors."""
    _print_json_lines(
        serving.visitors_of(store.read(CHECKINS, venueid=venueid), venueid)
    )


def unused(store: Store) -> None:
    """Print store paths that are no longer needed by any table, target or stream. Nothing is deleted."""
    for path in chain(
        layout.find_unreferenced_parts(store, *exported_snapshots(store)),
        applied_inbox_files(store),
    ):
        print(path)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    model_dir: str | None,
) -> None:
    """Run a predefined query against a data directory."""
    query_fn = all_queries()[name]
    if model_dir and "model_dir" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{name} has no model")
    result = (
        query_fn(spark, data_dir, model_dir) if model_dir else query_fn(spark, data_dir)
    )
    if output:
        result.write.parquet(output)
    else:
        _print_json_lines(result)


COMMANDS: dict[str, Callable] = {
    "attach": attach,
    "load": load.load_history,
    "type-history": load.type_history,
    "merge": merge,
    "archive": archive,
    "archive-stream": archive_stream,
    "replay": replay,
    "count": counting.count_visits,
    "go-live": counting.go_live,
    "serve": serve,
    "count-earlier": counting.count_with_earlier_visitors,
    "count-distinct": counting.count_distinct_venues,
    "emit-pairs": counting.emit_pairs,
    "consume-pairs": counting.consume_pairs,
    "fold-backlog": backlog.fold_pairs,
    "track-suggestions": ranked.track_suggestions,
    "log-ranked": ranked.log_ranked_changes,
    "track-checkins": ingest.track_checkins,
    "valid-visits": ingest.append_valid_visits,
    "drop-retries": ingest.append_unique_checkins,
    "track-load": activity.track_load,
    "watch": watch,
    "export": export,
    "publish": publish,
    "expire": expire,
    "recount": maintain.recount,
    "compact": maintain.compact_ranked,
    "repair": maintain.repair_ranked,
    "merge-parts": layout.merge_parts,
    "unused": unused,
    "friends": friends,
    "pair": pair,
    "visitors": visitors,
    "query": query,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haunts", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        parameters = [
            parameter
            for parameter in inspect.signature(job).parameters
            if parameter in OPTIONS
        ]
        for parameter in parameters:
            option = OPTIONS[parameter]
            subparser.add_argument(
                f"--{parameter.replace('_', '-')}",
                required="default" not in option,
                **option,
            )
        if "interval" in parameters:
            subparser.add_argument(
                "--once",
                dest="interval",
                action="store_const",
                const=None,
                help="take what is there, then stop",
            )
        if {"source", "store", "interval"} <= set(
            parameters
        ) and "start" not in parameters:
            subparser.add_argument(
                "--start",
                dest="first_start",
                default=EARLIEST,
                metavar="START",
                help=START_HELP,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    name = args.pop("command")
    spark = build_session(f"haunts {name}")
    if "store" in args:
        args["store"] = Store(spark, args["store"])
    if start := args.pop("first_start", None):
        stream_args = (args[parameter] for parameter in ("source", "topics", "store"))
        args["source"] = with_starting_offsets(
            start, *stream_args, job=COMMANDS[name].__name__ + args.get("group", "")
        )
    if "spark" in inspect.signature(COMMANDS[name]).parameters:
        args["spark"] = spark
    COMMANDS[name](**args)


def _read_visits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["visits"]).parquet(path)


def _print_json_lines(df: DataFrame) -> None:
    """Print rows as JSON lines, fetching one partition at a time."""
    json_lines = df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")
    sys.stdout.writelines(f"{line}\n" for (line,) in json_lines.toLocalIterator())
