"""Small edge-case test tables. All data, including the malformed lines, is synthetic.

The traffic spans the Unix epoch, so about half of the timestamps are negative.
"""

import random

from footfall.settings import DAY_MS, MINUTE_MS

START_MS = -2 * DAY_MS
END_MS = 2 * DAY_MS + 100_000

MALFORMED_LINES = [
    None,
    "",
    ";",
    "7",
    "7;",
    "7;;12",
    "7; 12",
    "7;12\n",
    "7;1e3",
    "7;1.0",
    "7;+",
    "7;١٢",
    "7;9223372036854775808",
    "7;-9223372036854775809",
]
EDGE_CASE_LINES = [
    ";5",
    " 7;5",
    "07;+5",
    "7;0000000000000000000005",
    "é;-5;x;y",
    "🙂;5",
    "ｕ;5",
    "a\nb;5",
]


def _make_burst(user, start_ms, count, step_ms=500):
    return [(user, start_ms + index * step_ms) for index in range(count)]


def _clicks(rng):
    clicks = []
    for user in [-3, 0, 7, 9, 10, 100, 2**53 + 1, *range(20, 45)]:
        for _ in range(rng.randint(1, 6)):
            event_ms = rng.randrange(START_MS, END_MS - 10 * MINUTE_MS, 20_000)
            for _ in range(rng.randint(1, 5)):
                clicks.append((user, event_ms))
                event_ms += rng.choice([0, 1, 10_000, 30_001, 59_999, 60_000, 60_001])
    clicks += (
        _make_burst(1, 0, 80)
        + _make_burst(2, -MINUTE_MS, 81)
        + [(2, 0), (2, 5 * MINUTE_MS)]
    )
    # A burst that crosses a window boundary, and one consisting entirely of duplicate rows.
    clicks += _make_burst(3, 35_000, 100) + _make_burst(4, DAY_MS, 90, step_ms=0)
    for user, minutes in {
        5: [*range(10), 11, 12, 14, 20],
        6: [0, 1, 30, 31],
        8: [30, 31],
        11: [30, 31],
        12: [31, 50],
    }.items():
        for minute in minutes:
            clicks += _make_burst(user, (minute - 3) * MINUTE_MS, 81 + minute % 3)
    # A session that crosses midnight, and another that starts a day after its midpoint.
    clicks += _make_burst(13, -DAY_MS - 100_000, 30, 7_000) + [(13, -2_000)]
    # Spans that close exactly at the end of the traffic or stay open.
    clicks += [
        (14, END_MS - 60_000),
        (15, END_MS - 59_999),
        (16, END_MS - 170_000),
        (17, END_MS),
    ]
    return clicks + _make_burst(18, END_MS - 30_000, 85, 100)


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)
    clicks = _clicks(rng)
    delays = [0] * 12 + [900, 70_000, 4_000_000, DAY_MS, 3 * DAY_MS]
    arrivals = sorted(
        (event_ms + rng.choice(delays), user, event_ms) for user, event_ms in clicks
    )
    visits = [
        (user, event_ms * 1000 + rng.randrange(1000), arrival_ms * 1000)
        for arrival_ms, user, event_ms in arrivals
    ]
    visits += [(None, 5_000, 0)] * 90
    visits += [(7, None, 0), (99, None, 0), (None, None, 9 * DAY_MS * 1000)]

    records = [
        (arrival_ms, user % 3, str(user), f"{user};{event_ms}")
        for arrival_ms, user, event_ms in arrivals
    ]
    records += [
        (rng.randrange(START_MS, END_MS), 1, None, line)
        for line in MALFORMED_LINES + EDGE_CASE_LINES
    ]
    records += [(0, 0, "7", "7;1"), (0, 29, None, "8;1")]
    lines, offset = [], 0
    for arrival_ms, partition, key, line in sorted(
        records, key=lambda record: record[0]
    ):
        offset += rng.choice([1] * 20 + [2**19, 2**31])
        lines += [(offset, partition, key, line, arrival_ms * 1000)] * rng.choice(
            [1] * 15 + [2, 3]
        )

    keys = ["2", "4", "7", "9", "10", "07", " 7", "", "é", "🙂", "ｕ", "100", "21"]
    commands = [
        (-DAY_MS, "flush"),
        (0, "flush"),
        (0, "expire"),
        (MINUTE_MS, "flush"),
        (5, "FLUSH"),
    ]
    commands += [(rng.randrange(-DAY_MS, END_MS, 20_000), "expire") for _ in range(40)]
    commands += [(minute * MINUTE_MS, "expire") for minute in range(-5, 40)]
    return {
        "page_visits": visits,
        "topic_lines": lines,
        "events": [
            (
                index // 2,
                event_us,
                user,
                rng.choice(["view", "buy", "unknown", "", None]),
            )
            for index, (user, event_us, _) in enumerate(visits)
        ],
        "session_pieces": [
            *[(rng.choice(keys), *rng.sample(range(-900_000, 900_000, 30_000), 2), 3)]
            * 2,
            *[
                (
                    rng.choice(keys[:3]),
                    start,
                    start + rng.choice([0, -1, 1, 200_000]),
                    2,
                )
                for start in rng.sample(range(-9_000_000, 9_000_000, 60_000), 120)
            ],
            ("far", -(2**63), -(2**63) + 5, 1),
            ("far", 2**63 - 1, 2**63 - 70_000, -1),
            ("far", 2**63 - 1, 2**63 - 1, 2**31 - 1),
            (None, 1, 2, 3),
            ("7", None, 2, 3),
            ("7", 1, None, 3),
            ("7", 1, 2, None),
        ],
        "known_bots": [
            ("2", "False"),
            ("4", "True"),
            ("9", "True"),
            ("07", "True"),
            (" 7", "True"),
            ("10", "true"),
            ("21", "True "),
            ("100", ""),
        ],
        "board_entries": [
            (key, board, rng.choice([0.0, -999.0, -1500.0, 1999.9, 1999.0, 1.7e12]))
            for key in keys
            for board in ["viewers", "engagement", "bots", "Viewers", "", "a/b=c"]
        ],
        "user_labels": [
            (2, True),
            (3, True),
            (4, False),
            (7, False),
            (9, None),
            (555, True),
        ],
        "store_commands": [
            (index, issued_ms * 1000, command)
            for index, (issued_ms, command) in enumerate(commands)
        ],
        "id_cohorts": [
            ("low", -5, 8, 1, 10),
            ("overlapping", 5, 21, 2**20, 2**20),
            ("unplanned", 30, 40, 0, 5),
            ("nobody", 50, 50, 1, 1),
            ("backwards", 9, 2, 1, 1),
        ],
    }
