"""A small synthetic dataset covering edge cases: nulls, duplicates, extreme IDs and malformed messages."""

import random
from datetime import datetime, timedelta

from haunts.sources.tables import SCHEMAS
from tests.support import START, checkin_message, write_file

USERS = [0, -5, -(2**63), 2**63 - 1, 2**40, *range(1, 36)]
VENUES = [7, 0, 2**63 - 1, -3, *range(8, 30)]

# Synthetic payloads that are deliberately malformed or unusual.
EDGE_CASE_CHECKINS = [
    "",
    " ",
    "{bad",
    "null",
    "[1, 2]",
    "{}",
    checkin_message(1, 7)[:-1],
    checkin_message(1, 7) + " trailing",
    checkin_message("5", 7),
    checkin_message(5.0, 7),
    checkin_message(2**63, 7),
    checkin_message(None, 7),
    checkin_message(2, 9, rating="good"),
    checkin_message(2, 10, rating=2**31),
    checkin_message(3, 9, created_at=""),
    checkin_message(3, 10, created_at="2024-02-30 10:00:00"),
    checkin_message(4, 9, partitionkey=None),
    checkin_message(4, 10, partitionkey=" "),
    checkin_message(6, 9, device={"userid": 99}, tags=["é"], verified=True),
    '{"UserId": 5, "venueid": 7}',
    '  {"venueid":11,"rating":1,"userid":8,"created_at":"soon","partitionkey":"東京"}  ',
]
EDGE_CASE_PAIRS = [
    None,
    "",
    "userid,count,friendid",
    "1,1",
    "1,1,2,extra",
    " 1,1,2",
    "+1,01,002",
    "1,1.0,2",
    "3,1,3",
]
EDGE_CASE_PAIRS += [
    "4,-9,5",
    "1,0,6",
    f"{2**63},1,2",
    f"1,{2**31},2",
    '"1",1,2',
    "١,1,2",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    " ",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
    "2024-3-1 10:00:00",
    "1970-01-01 00:00:00",
]


def random_checkin(rng):
    """Return a random (venue, user) pair, skewed toward the first venue (about a third of draws) and the last user."""
    venue = rng.choices(VENUES, [len(VENUES) / 2, 3, 2, *[1] * (len(VENUES) - 3)])[0]
    return venue, rng.choices(USERS, [*[1] * (len(USERS) - 1), 8])[0]


def generate_checkins(seed=1, size=230):
    """Return distinct ``venueid, userid`` rows, including an isolated user and an isolated pair of users."""
    rng = random.Random(seed)
    return sorted(
        {random_checkin(rng) for _ in range(size)}
        | {(100, 100), (101, 101), (101, 102), (7, 103), (7, 104)}
    )


def visits(rng):
    records = []
    for _ in range(400):
        arrival_time = datetime(
            2024,
            rng.randint(4, 6),
            rng.randint(1, 3),
            rng.randint(0, 2),
            0,
            rng.randint(0, 20),
        )
        event_time = str(
            arrival_time - timedelta(seconds=rng.choice([-5, 0, 10, 11, 90_000]))
        )
        venue, user = (
            None if rng.random() < 0.03 else value for value in random_checkin(rng)
        )
        rating = rng.choice([None, -1, 9, *range(6), *range(6)])
        producer = rng.choice([None, "", " 1", "é", *"111223"])
        records.append(
            (
                venue,
                user,
                rating,
                event_time if rng.random() < 0.9 else rng.choice(EDGE_CASE_TIMESTAMPS),
                producer,
                arrival_time,
            )
        )
    early_visits = [(200, 1, 1), (200, 2, 1), (200, 3, 2), (7, 300, 1)]
    records += [
        (venue, user, 3, None, "1", datetime(2024, month, 1))
        for venue, user, month in early_visits
    ]
    return (
        records
        + records[:20]
        + [(100, 100, 3, "2024-04-01 10:00:00", "1", datetime(2024, 4, 1, 10))]
    )


def tables():
    rng = random.Random(2)

    def generate_checkin_payloads():
        payloads = [
            checkin_message(*reversed(random_checkin(rng)), rating=rng.randint(0, 5))
            for _ in range(120)
        ]
        return payloads + payloads[:10] + EDGE_CASE_CHECKINS * 2

    def generate_metadata(payloads, topics):
        timestamps = [
            START + timedelta(seconds=rng.randint(0, 120) / 2) for _ in payloads
        ]
        return [
            (rng.choice(topics), rng.randint(0, 2), 2 * index, timestamp)
            for index, timestamp in enumerate(timestamps)
        ]

    live_payloads = [
        *generate_checkin_payloads(),
        None,
        checkin_message(1, 8).replace(", ", ",\n"),
        checkin_message(2, 8) + "\r",
    ]
    event_users, stored_users = USERS[:12], USERS[:14]
    pair_payloads = [
        f"{rng.choice(event_users)},{rng.choice([1, 1, 2])},{rng.choice(event_users)}"
        for _ in range(150)
    ] + EDGE_CASE_PAIRS
    counts = {
        (rng.choice(stored_users), rng.choice(stored_users)): rng.choice(
            [None, 0, 1, 1, 2, 3]
        )
        for _ in range(150)
    }
    flags = [True, True, False, None]
    ranked_log = {
        (user, rng.randint(0, 4), friend): rng.choice(flags)
        for user, friend in [*counts] * 2
    }
    user_ids = [None, 999, *USERS[:14]]
    lookup_kinds = ["friends", "pair", "venue", "Pair"]
    topics = ["checkins_app", "checkins_web", "checkins_app_old"]
    return {
        "visits": visits(rng),
        "archive_lines": [
            (f"{rng.randint(0, 2)}.txt", payload)
            for payload in generate_checkin_payloads()
        ],
        "checkin_messages": [
            (*metadata, "1", payload)
            for metadata, payload in zip(
                generate_metadata(live_payloads, topics), live_payloads
            )
        ],
        "pair_messages": [
            (*metadata, payload)
            for metadata, payload in zip(
                generate_metadata(pair_payloads, ["pair_events"]), pair_payloads
            )
        ],
        "consumer_offsets": [
            ("archiver", "checkins_app", 0, 101),
            ("archiver", "checkins_web", 1, 10_000),
            ("Archiver", "checkins_app", 1, 50),
            ("pair_counter", "pair_events", 0, 150),
            ("monitor", "gone", 0, 5),
        ],
        "checkins": generate_checkins(3, 60) + generate_checkins(3, 60)[:3],
        "user_friend": [(*pair, count) for pair, count in counts.items()],
        "user_count": [(*key, flag) for key, flag in ranked_log.items()],
        "lookups": [
            (
                request_id,
                START,
                rng.choice(lookup_kinds),
                rng.choice(user_ids),
                rng.choice(user_ids),
                rng.choice([None, 999, *VENUES]),
            )
            for request_id in range(120)
        ],
    }


def write_data_dir(data_dir, rows_by_table):
    """Write one Parquet file per table. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(data_dir)
