"""A small synthetic dataset that covers boundary conditions.

All data is generated for the tests, including the names, IP addresses and deliberately malformed lines.
The data is skewed: one user has a third of the logins. Time gaps are often exactly at a threshold or a microsecond
off it, IDs are negative or exceed 32 bits, and strings contain quotes, line breaks and non-BMP characters.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal

from loginrisk import schema
from tests.support import parse_timestamp

HOT_USER_ID = 2**40
USER_IDS = [HOT_USER_ID, -3, 0, *range(1, 22)]
DEVICE_IDS = [2**35, *range(30)]
STATUSES = ["success"] * 9 + ["failure"] * 6 + ["locked", "FAILURE", "success ", ""]
IP_ADDRESSES = [
    "198.18.4.7",
    "198.18.4.200",
    "198.18.5.1",
    "10.0.0.1",
    "10.0.0.1",
    "255.255.255.255",
]
INVALID_IP_ADDRESSES = [
    None,
    "",
    "198.18.04.7",
    "198.18.4.7 ",
    "198.18.4.7\n",
    "198.18.4.256",
    "2001:db8::1",
    "١.٢.٣.٤",
]

MICROSECOND = timedelta(microseconds=1)
_TIME_THRESHOLDS = [timedelta(minutes=minutes) for minutes in (9, 15, 30, 60, 24 * 60)]
GAPS = (
    [timedelta(0)] * 5
    + [MICROSECOND]
    + _TIME_THRESHOLDS * 2
    + [limit + sign * MICROSECOND for limit in _TIME_THRESHOLDS for sign in (1, -1)]
)

# Daylight saving time starts in New York that night: clocks skip from 02:00 to 03:00.
START = parse_timestamp("2025-03-09 01:30:00")


def _make_dimensions() -> dict:
    departments = ["Sales"] * 8 + ["sales", "Sales ", None, "NA"]
    names = [
        None,
        "",
        'Ann "Ace" Lee',
        "Lee, Ann",
        "two\nlines",
        'a\r\n"b"\n\nc',
        " pad ",
        "back\\slash",
        "𝒜" * 100,
    ]
    locations = [
        ("Alpha", "Aland", "40.7128", "-74.006"),
        ("Beta", "Bland", "51.5074", "-0.1278"),
        (None, "Cland", "1.3521", "103.8198"),
        ("Alpha", None, "41.7128", "-74.006"),
        ("Unmapped", "Dland", None, None),
        ("Half", "Dland", "10", None),
        ("East, Far", "Eland", "0.000001", "179.999999"),
        ("West", "Eland", "-0.5", "-179.999999"),
        ("Pole", "", "90", "0"),
    ]
    sensitivity_levels = ["high", "low", "high", "High", "high ", None, "medium"]
    return {
        schema.USERS: [
            (
                user_id,
                f"user{user_id}",
                names[n % len(names)],
                departments[n % len(departments)],
                None,
                START + n * MICROSECOND,
            )
            for n, user_id in enumerate([*USER_IDS, 500, 501])
        ],
        schema.DEVICES: [
            (device_id, f"device-{device_id}", "laptop", "", None)
            for device_id in DEVICE_IDS
        ],
        schema.LOCATIONS: [
            (
                n,
                city,
                country,
                *[Decimal(degrees) if degrees else None for degrees in coordinates],
            )
            for n, (city, country, *coordinates) in enumerate(locations)
        ],
        schema.APPLICATIONS: [
            (n, f"app{n}", level) for n, level in enumerate(sensitivity_levels)
        ],
    }


def _make_login_attempt(rng: random.Random, user_id, event_time) -> tuple:
    usual_device_id = DEVICE_IDS[(user_id or 0) % len(DEVICE_IDS)]
    return (
        user_id,
        rng.choice(
            [usual_device_id] * 20
            + [DEVICE_IDS[(user_id or 0) // 4 % 7], rng.choice(DEVICE_IDS), None, 999]
        ),
        rng.choice([0] * 12 + [1] * 8 + [*range(9), None, 999]),
        rng.choice([0, 1] * 25 + [*range(7), None, 999]),
        event_time,
        rng.choice(STATUSES),
        rng.choice(IP_ADDRESSES * 3 + INVALID_IP_ADDRESSES),
    )


def _make_attack_attempts() -> list[tuple]:
    breach_time = parse_timestamp("2025-03-20 03:00:00")
    failure_times = [
        breach_time - timedelta(hours=hours) for hours in range(0, 100, 4)
    ] + [breach_time - timedelta(hours=96) - MICROSECOND]
    attempts = []
    for user_id, pivot_delay in [
        (1, timedelta(minutes=15)),
        (2, timedelta(minutes=15) + MICROSECOND),
        (3, timedelta(0)),
    ]:
        attempts += [
            (user_id, 28, 2, 1, event_time, "failure", "203.0.113.9")
            for event_time in failure_times
        ]
        attempts += [
            (user_id, 28, 2, 0, event_time, "success", None)
            for event_time in (breach_time, breach_time + pivot_delay)
        ]
    for n, target_ids in enumerate(
        [range(12), range(4, 16), range(5, 17), range(10), range(20)]
    ):
        event_times = [
            START + timedelta(minutes=3 * target_id) for target_id in target_ids
        ]
        attempts += [
            (user_id, 29, 1, 1, event_time, "failure", f"203.0.113.{n}")
            for user_id, event_time in zip(target_ids, event_times)
        ]
    attempts += [(4, 29, 1, 1, START - MICROSECOND, "success", "203.0.113.0")] * 12
    attempts += [(501, 1, 0, 0, START - timedelta(days=40), "success", None)]
    return (
        attempts
        + [(HOT_USER_ID, 1, 0, 0, START + timedelta(days=2), "failure", "10.0.0.1")]
        * 40
    )


def _make_logins(rng: random.Random) -> list[tuple]:
    attempts = _make_attack_attempts()
    for user_id in [*USER_IDS, None, 999]:
        event_time = START
        for n in range(450 if user_id == HOT_USER_ID else 30):
            attempts.append(_make_login_attempt(rng, user_id, event_time))
            event_time += (
                timedelta(days=60) - rng.choice([0, 1]) * MICROSECOND
                if n == 24
                else rng.choice(GAPS)
            )
    event_ids = [-5, *rng.sample(range(1, 2 * len(attempts)), len(attempts) - 1)]
    return [
        (event_id * 2**24, *attempt) for event_id, attempt in zip(event_ids, attempts)
    ]


def _make_login_feed(rng: random.Random, logins: list[tuple]) -> list[tuple]:
    feed = []
    for delivery_id in rng.sample(range(1000), 160):
        existing = rng.choice(logins)
        event_id = rng.choice([existing[0], existing[0], rng.randrange(1, 40), None])
        row = [
            event_id,
            *rng.choice(
                [
                    existing[1:],
                    _make_login_attempt(
                        rng, rng.choice(USER_IDS[:15]), existing[5] - GAPS[-1]
                    ),
                ]
            ),
        ]
        if rng.random() < 0.25:
            column_index, value = rng.choice(
                [
                    (5, None),
                    (6, None),
                    (6, "x" * 21),
                    (6, "𝒜" * 20),
                    (7, "9" * 46),
                    (2, None),
                ]
            )
            row[column_index] = value
        feed.append((delivery_id, *row, existing[5] + rng.choice(GAPS)))
    only_login = next(row for row in logins if row[1] == 501)
    return [*feed, *feed[:20], (1000, only_login[0], 500, *only_login[2:], START)]


def _make_user_feed(rng: random.Random) -> list[tuple]:
    usernames = [
        "user1",
        "user2",
        "USER1",
        "user1 ",
        "new",
        "newer",
        "",
        None,
        "u" * 51,
        "𝒜" * 50,
    ]
    changes = [
        (
            n,
            rng.choice(usernames),
            rng.choice([None, "N", "n" * 101]),
            "Sales",
            None,
            START + rng.choice(GAPS[3:8]),
        )
        for n in rng.sample(range(200), 50)
    ]
    return [
        *changes,
        *changes[:5],
        (200, f"user{HOT_USER_ID}", None, "Sales", None, START),
    ]


def _make_incidents(rng: random.Random, logins: list[tuple]) -> list[tuple]:
    rows = [(7, 5, None, 0, 0, START, "success", None, 99, None, None)]
    for n, login in enumerate(rng.sample(logins, 30)):
        attempt = _make_login_attempt(rng, login[1], login[5] + rng.choice(GAPS))
        rows.append(
            (
                login[0] + n % 2,
                *attempt,
                n // 3,
                "test",
                login[5] if n % 7 == 0 else None,
            )
        )
    return rows


def _make_verdicts(rng: random.Random, logins: list[tuple]) -> list[tuple]:
    labels = (
        ["true_positive"] * 2
        + ["false_positive"] * 3
        + ["TRUE_POSITIVE", "inconclusive", None]
    )
    delays = [timedelta(days=days) for days in (-40, 0, 1, 1, 7, 30, 60)] + [
        -MICROSECOND,
        timedelta(days=7) + MICROSECOND,
    ]
    reviewed_logins = rng.sample(logins, 120)
    rows = []
    for verdict_id in range(300):
        login = rng.choice(reviewed_logins)
        decided_at = rng.choice(
            [login[5] + rng.choice(delays)] * 9
            + [parse_timestamp("2025-04-01 00:00:00")]
        )
        rows.append(
            (
                verdict_id,
                rng.choice([login[0]] * 20 + [None, 3]),
                "analyst",
                rng.choice(labels),
                decided_at,
                "",
            )
        )
    return rows


_LOGIN_HEADER = ",".join(schema.LOGINS.columns)

VALID_FILES = {
    ("dim_user", "a.csv"): [
        "username,user_id,created_at",
        '"Lee, ""Ace""",1,',
        "",
        "NA,002,2025-03-09 02:30:00",
    ],
    ("dim_user", "b é.csv"): ['"user_id","username"', '"-3"," "', f"4,{'𝒜' * 50}"],
    ("dim_device", "a.csv"): [
        "device_id,device_fingerprint",
        "1,one",
        "999999999999999999,two",
    ],
    ("dim_location", "a.csv"): [
        "location_id,city,country,latitude,longitude",
        "1,Alpha,Aland,40.71280049999999999999999999999999999999999999,-74.0059995",
        '2,"",Bland,0051,-0.0000005',
        "3,Edge,Cland,999.9999994,-999.999999",
    ],
    ("dim_application", "a.csv"): [
        "application_id,app_name,sensitivity_level",
        "1,Mail,high",
        "2,mail,",
    ],
    ("fact_login_events", "a.csv"): [
        _LOGIN_HEADER,
        "1,1,1,1,1,2025-03-09 01:59:00,success,",
        "2,1,999999999999999999,2,1,2025-03-09 02:08:00,success,10.0.0.1",
        "3,,1,1,1,2024-02-29 23:59:59,failure,",
        "4,02,1,3,2,2025-01-01 12:00:00, ,",
    ],
    ("fact_login_events", "header-only.csv"): ["nonsense"],
    ("notes", "dim_user.csv"): ["anything", 'at "all'],
}

INVALID_FILES = {
    ("dim_user", "a.csv"): [
        "user_id,username,created_at",
        *[
            "1,twin,",
            "01,twin,",
            ",twin,",
            ",,",
            f"2,{'x' * 50} ,",
            "user_id,username,created_at",
        ],
        *[
            "3,short",
            "3,long,,",
            '3,"open,',
            '3,mid"quote,',
            '3,"closed"early,',
            '3, "spaced",',
            " ",
            '"',
        ],
        *[f"{text},name," for text in ("+3", " 3", "3.0", "1e3", "٣", "1" * 19, "-")],
        *[
            f"3,name,{day} 00:00:00"
            for day in ("2025-02-29", "2025-1-01", "0000-01-01", "2025-13-01")
        ],
        *[
            f"3,name,2025-01-01{time}"
            for time in ("", "T00:00:00", " 24:00:00", " 23:59:60", " 00:00:00.5")
        ],
    ],
    ("dim_user", "undeclared.csv"): ["uid,username", "5,five"],
    ("dim_user", "repeated.csv"): ["user_id,user_id", "5,5"],
    ("dim_user", "open-quote.csv"): ['"user_id,username', "5,five"],
    ("dim_user", "case.csv"): ["User_Id,username", "5,five"],
    ("dim_user", "blank.csv"): ["", "user_id,username", "5,five"],
    ("dim_device", "a.csv"): ["device_id", "1", '""'],
    ("dim_location", "a.csv"): [
        "location_id,latitude,longitude",
        "1,999.9999995,-1000",
        "2,.5,0",
        "3,5.,0",
    ],
    ("fact_login_events", "a.csv"): [
        _LOGIN_HEADER,
        "1,1,7,2,1,,,",
        "1,1,7,2,1,,,",
        f"2,3,1,1,,,{'s' * 21},{'9' * 46}",
    ],
}


def _make_landing_lines() -> list[tuple]:
    carriage_return_files = {
        ("dim_application", "a.csv"): ["app_name,application_id", "Mail,1\r"]
    }
    loads = {
        -1: INVALID_FILES,
        1: {("notes", "a.csv"): ["no tables"]},
        2: VALID_FILES,
        10: carriage_return_files,
    }
    lines = [
        (line_index, load_no, *file_key, line)
        for load_no, files in loads.items()
        for file_key, content in files.items()
        for line_index, line in enumerate(content)
    ]
    return [(3 * n, *line[1:]) for n, line in enumerate(sorted(lines))]


def make_edge_case_tables(seed: int = 1) -> dict:
    rng = random.Random(seed)
    logins = _make_logins(rng)
    cutover_time = START + timedelta(days=1)
    tables = {
        **_make_dimensions(),
        schema.LOGINS: logins,
        schema.LOGIN_FEED: _make_login_feed(rng, logins),
        schema.USER_FEED: _make_user_feed(rng),
        schema.INCIDENTS: _make_incidents(rng, logins),
        schema.VERDICTS: _make_verdicts(rng, logins),
        schema.LANDING_LINES: _make_landing_lines(),
        schema.ALLOWLIST: [
            (HOT_USER_ID, 0),
            (HOT_USER_ID, 1),
            (HOT_USER_ID, 1),
            (1, 0),
            (2, 1),
            (None, 1),
            (3, None),
            (4, 999),
        ],
        schema.VPN_EXITS: [
            *[
                ("198.18.4.0/24", provider, None, None)
                for provider in (None, "b", "b", "Ä")
            ],
            ("198.18.4.77/24", "a", None, None),
            ("198.18.4.192/26", None, START, cutover_time),
            ("198.18.5.1/32", "c", cutover_time, cutover_time),
            (
                "0.0.0.0/0",
                "everything",
                cutover_time,
                cutover_time + timedelta(hours=6),
            ),
            ("255.255.255.255/32", "last", cutover_time, None),
            *[
                (cidr, "bad", None, None)
                for cidr in (
                    None,
                    "",
                    "10.0.0.0/08",
                    "10.0.0.0/33",
                    " 10.0.0.0/8",
                    "::/0",
                )
            ],
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
