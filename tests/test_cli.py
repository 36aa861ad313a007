"""End-to-end CLI tests, from loading historical data to serving suggestions."""

import inspect
import json
from collections import Counter

import pytest

from haunts.cli import COMMANDS, OPTIONS, build_parser, main
from tests.support import FakeMessageLog, checkin_message, seed_store, rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(command):
        main(command.split())
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.mark.parametrize("command", COMMANDS)
def test_every_job_parameter_has_option_or_default(command):
    for name, parameter in inspect.signature(COMMANDS[command]).parameters.items():
        assert (
            name == "spark"
            or name in OPTIONS
            or parameter.default is not parameter.empty
        )


def test_trigger_interval_defaults_to_ten_seconds_and_can_be_overridden():
    base_args = "count --source log --store store".split()
    parsed = [
        build_parser().parse_args(base_args + extra_args)
        for extra_args in ([], ["--interval", "2"], ["--once"])
    ]
    assert [args.interval for args in parsed] == [10, 2, None]


def test_end_to_end_from_topics_to_suggestions(run, tmp_path):
    feed = FakeMessageLog(tmp_path / "feed")
    store_arg = f"--store {tmp_path}/store"
    feed.send([checkin_message(1, 10), checkin_message(2, 10)], topic="old")
    feed.send([checkin_message(3, 10), checkin_message(3, 10)], topic="new")
    summary = run(
        f"archive --source {feed.folder} --topics old --group archiver --folder {tmp_path}/history {store_arg}"
    )
    assert [row["archived"] for row in summary] == [2]
    run(f"load --history-folder {tmp_path}/history {store_arg}")
    run(
        f"emit-pairs --source {feed.folder} --topics new --target text:{tmp_path}/pairs {store_arg} --once"
    )
    run(f"consume-pairs --source text:{tmp_path}/pairs {store_arg} --once")
    assert [
        (row["friendid"], row["common_count"])
        for row in run(f"friends --userid 1 {store_arg}")
    ] == [(3, 2), (2, 1)]
    assert run(f"pair --userid 3 --friendid 2 {store_arg}") == [
        {"userid": 3, "friendid": 2, "common_count": 2}
    ]
    assert [row["userid"] for row in run(f"visitors --venueid 10 {store_arg}")] == [
        1,
        2,
    ]


def test_store_can_be_attached_only_once(run, town_dir, tmp_path):
    run(f"attach --data-dir {town_dir} --store {tmp_path}")
    assert run(f"visitors --venueid 100 --store {tmp_path}") == [
        {"venueid": 100, "userid": 100}
    ]
    with pytest.raises(SystemExit):
        run(f"attach --data-dir {town_dir} --store {tmp_path}")


def test_export_is_incremental(spark, run, store, feed, home):
    seed_store(store, home, counts={(1, 2): 5, (3, 4): 1})
    export_command = f"export --store {store.root} --table user_friend --sink-format orc --sink-options path={home}/served"
    run(export_command)
    feed.send(["1,1,2"])
    run(f"consume-pairs --source {feed.folder} --store {store.root} --once")
    run(export_command)
    run(export_command)
    assert rows(spark.read.orc(f"{home}/served")) == Counter(
        [(1, 2, 5), (3, 4, 1), (1, 2, 6), (2, 1, 1)]
    )


def test_new_export_target_gets_all_rows_with_renamed_columns(spark, run, store, home):
    seed_store(store, home, counts={(1, 2): 5})
    export_command = f"export --store {store.root} --table user_friend --sink-format orc --sink-options path={home}"
    run(f"{export_command}/first")
    run(f"{export_command}/second --rename common_count=count")
    assert spark.read.orc(f"{home}/second").first().asDict() == {
        "userid": 1,
        "friendid": 2,
        "count": 5,
    }


def test_stream_starting_at_archiver_offsets_does_not_double_count(run, feed, home):
    source_arg = f"--source {feed.folder}"
    store_arg = f"--store {home}/store"
    feed.send([checkin_message(1, 10), checkin_message(2, 10)])
    run(f"archive {source_arg} --group archiver --folder {home}/history {store_arg}")
    feed.send([checkin_message(1, 10)])
    feed.send([checkin_message(2, 10)], partition=1)
    run(f"load --history-folder {home}/history {store_arg} --targets {home}/served")
    for _ in range(2):
        run(
            f"count {source_arg} --start group:archiver {store_arg} --once --targets {home}/served"
        )
        assert run(f"pair --userid 1 --friendid 2 {store_arg}") == [
            {"userid": 1, "friendid": 2, "common_count": 3}
        ]


def test_query_result_is_printed_or_written(spark, run, town_dir, tmp_path):
    command = f"query --name serve_pair_lookups --data-dir {town_dir}"
    run(f"{command} --output {tmp_path}/answers")
    assert len(run(command)) == spark.read.parquet(f"{tmp_path}/answers").count() > 0
