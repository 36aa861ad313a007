"""Tests that the archiver writes each message exactly once and never overwrites a file."""

import random
from collections import Counter

import pytest

from haunts.jobs.archive import Archiver, get_archived_file_stats
from haunts.sources.catalog import OFFSETS, QUARANTINED_MESSAGES
from haunts.sources.files import HadoopFileSystem
from haunts.sources.topics import TextTopics
from haunts.streaming.ingest import archive_stream
from tests.support import outage_at, rows

# Synthetic 9-byte payloads, so each line is 10 bytes including the newline.
TEXTS = [f"text é{number:02d}" for number in range(10)]


@pytest.fixture
def folder(home):
    return home / "archive"


def read_archived_lines(archive_dir, topic="live"):
    return [
        path.read_text("utf-8").splitlines()
        for path in sorted((archive_dir / f"topic={topic}").glob("*/*.txt"))
    ]


@pytest.mark.overlapping
def test_files_roll_over_at_size_threshold_and_last_file_is_flushed(
    store, feed, folder
):
    feed.send([*TEXTS, None, "two\nlines"])
    feed.send(["", " {bad "], topic="other")
    feed.send(["unwanted"], topic="live_old")
    summary_df = Archiver(store, "archiver", folder, file_bytes=35).catch_up(
        feed.log, "live,other"
    )
    assert sum(read_archived_lines(folder), []) == TEXTS
    assert [len(lines) for lines in read_archived_lines(folder)] == [4, 5, 1]
    assert read_archived_lines(folder, "other") == [["", " {bad "]]
    assert read_archived_lines(folder, "live_old") == []
    assert rows(summary_df) == Counter(
        [("live", 0, 10, 2, 100, 12), ("other", 0, 2, 0, 8, 14)]
    )
    assert rows(store.read(QUARANTINED_MESSAGES), "reason") == Counter(
        [("no_text",), ("several_lines",)]
    )


@pytest.mark.overlapping
def test_each_run_archives_only_new_messages(store, feed, folder):
    for batch in TEXTS[:4], TEXTS[4:]:
        feed.send(batch)
        Archiver(store, "archiver", folder).catch_up(feed.log, None)
    assert Archiver(store, "archiver", folder).catch_up(feed.log, None).isEmpty()
    assert read_archived_lines(folder) == [TEXTS[:4], TEXTS[4:]]


@pytest.mark.parametrize("rename", [1, 2, 3, 4, 5])
def test_next_run_recovers_from_crash(store, feed, folder, rename):
    feed.send(TEXTS)
    with outage_at(HadoopFileSystem, "move", rename):
        Archiver(store, "archiver", folder, file_bytes=35).catch_up(feed.log, None)
    assert store.read(OFFSETS).isEmpty()
    Archiver(store, "archiver", folder, file_bytes=35).catch_up(feed.log, None)
    assert sum(read_archived_lines(folder), []) == TEXTS
    assert rows(store.read(OFFSETS)) == {("archiver", "live", 0, 10): 1}


@pytest.mark.overlapping
def test_stream_stops_at_file_limit_and_resumes_on_restart(store, feed, folder):
    feed.send(TEXTS)
    archive_stream(
        feed.log,
        None,
        Archiver(store, "archiver", folder, file_limit=2, file_bytes=35),
        interval=0.1,
    )
    assert len(read_archived_lines(folder)) == 2
    feed.send(TEXTS[:1])
    archive_stream(feed.log, None, Archiver(store, "archiver", folder), interval=None)
    assert sum(read_archived_lines(folder), []) == TEXTS + TEXTS[:1]


@pytest.mark.overlapping
def test_stream_and_catch_up_share_consumer_group_offsets(store, feed, folder):
    feed.send(TEXTS[:3])
    Archiver(store, "archiver", folder).catch_up(feed.log, None)
    feed.send(TEXTS[3:6])
    archive_stream(feed.log, None, Archiver(store, "archiver", folder), interval=None)
    feed.send(TEXTS[6:])
    Archiver(store, "archiver", folder).catch_up(feed.log, None)
    assert sum(read_archived_lines(folder), []) == TEXTS


@pytest.mark.overlapping
def test_slow_stream_fills_one_file_across_restarts_and_defers_offset_commit(
    store, feed, folder
):
    state_per_run = []
    for batch in TEXTS[:2], TEXTS[2:4], TEXTS[4:6]:
        feed.send(batch)
        archive_stream(
            feed.log,
            None,
            Archiver(store, "archiver", folder, file_bytes=35),
            None,
            keep_open=True,
        )
        state_per_run.append(
            (
                read_archived_lines(folder),
                [offset for (offset,) in rows(store.read(OFFSETS), "next_offset")],
            )
        )
    assert state_per_run == [([], []), ([], []), ([TEXTS[:4]], [4])]
    Archiver(store, "archiver", folder).deliver(closing=True)
    assert rows(get_archived_file_stats(store.spark, str(folder))) == Counter(
        [("live", 0, 4, 40), ("live", 1, 2, 20)]
    )


def test_multi_partition_input_produces_full_files_with_single_rename(
    store, feed, folder, monkeypatch
):
    rng = random.Random(0)
    rename_targets = []
    original_move = HadoopFileSystem.move
    monkeypatch.setattr(
        HadoopFileSystem,
        "move",
        lambda fs, *paths: (rename_targets.append(paths[1]), original_move(fs, *paths)),
    )
    lengths = [400, *(rng.randint(0, 60) for _ in range(599))]
    rng.shuffle(lengths)
    for partition in range(3):
        feed.send(
            ["x" * length for length in lengths[partition::3]], partition=partition
        )
    Archiver(store, "archiver", folder, file_bytes=1000).catch_up(feed.log, None)
    _, file_numbers, line_counts, file_sizes = zip(
        *sorted(rows(get_archived_file_stats(store.spark, str(folder))))
    )
    assert (file_numbers, sum(line_counts), sum(file_sizes)) == (
        tuple(range(len(file_numbers))),
        600,
        sum(lengths) + 600,
    )
    assert 1000 < min(file_sizes[:-1]) <= max(file_sizes) <= 1000 + 401 + 61
    assert len(file_numbers) > 10
    assert sum(str(folder) in target for target in rename_targets) == 1


def test_rejects_source_without_offsets(store, home, folder):
    text_source = TextTopics(str(home / "texts"))
    archiver = Archiver(store, "archiver", folder)
    with pytest.raises(ValueError, match="no offsets"):
        archiver.catch_up(text_source, None)
    with pytest.raises(ValueError, match="no offsets"):
        archive_stream(text_source, None, archiver, interval=None)
