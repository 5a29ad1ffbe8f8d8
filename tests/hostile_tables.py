"""Small randomized test tables with many nulls, blank strings, ties and duplicates.

Values have low cardinality so that keys collide often, and one hot key holds a third of the rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import at, days_ago

PARTS = ["HOT"] * 6 + [
    "",
    " ",
    "AB-1",
    "ab1",
    "AB-2",
    "AB-",
    "AB-12",
    "é😀",
    "é\uffff",
    "--",
    "X",
]
NAMES = [
    None,
    "",
    " ",
    "Acme",
    "ACME",
    "Acme ",
    "N/A",
    'a,"b"\r\nc\n\\',
    "😀",
    "\uffff",
]
URLS = ["hot"] * 4 + ["", "a", "b", "c", "d", "e", "f"]
PRICES = [
    None,
    "",
    "1",
    "1.0",
    " 2 ",
    "0",
    "-3",
    ".5",
    "1e3",
    "1e999",
    "$1",
    "nan",
    "1\n2",
]
STATUSES = [None, "", "Active", "Active", " Act\tive", "Obsolete"]
HEADERS = [
    None,
    "",
    "Price",
    "Part Status",
    " Part  Status",
    "Package",
    "Volts",
    "Replacement",
]
QUANTITIES = [
    None,
    "",
    " ",
    "0",
    "5",
    "5",
    "20",
    "1,000",
    "5K",
    "-1",
    "1234567890123",
    "7\n",
]
REQUEST_PARAMS = [
    None,
    "",
    "null",
    "[1]",
    '{"duration": 3, "region": -4}',
    '{"duration": "5", "region": 1.0, "desk": {"team": "a\\u00e9", "tags": [1, [2], null]}}',
    ' {"Duration": 5, "region": 9223372036854775808, "desk": {"team": 1, "tags": {}}} ',
    '{"duration": 5} x',
    '{"duration": 5}]',
    '{"duration": 5',
]
# This local time does not exist in New York because of the daylight saving time transition.
DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30)


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime:
        start = pick(
            [
                at(0),
                at(0),
                at(-43_200),
                at(-40 * 86_400),
                at(100_000),
                DST_GAP_TIMESTAMP,
            ]
        )
        return start + timedelta(
            seconds=pick([0, 60, 119.999999, 120, 600, 600.000001, 3600, -1])
        )

    def make_listing_row(url: str, seq: int, row_no: int, has_next: bool) -> tuple:
        headers = rng.choices(HEADERS, k=rng.randrange(7))
        pools = {
            "Price": PRICES,
            "Replacement": PARTS,
            "Package": ["", "SM"],
            "Volts": [None, "5"],
        }
        cells = [pick(pools.get(header, STATUSES)) for header in headers]
        product_id = (
            None
            if rng.random() < 0.004
            else pick(["", "1", "2", str(rng.randrange(90))])
        )
        return (
            *(url, seq, row_no, random_timestamp(), has_next or rng.random() < 0.1),
            *(pick([headers] * 15 + [None]), pick([cells] * 15 + [None, cells[1:]])),
            *(product_id, pick([None, *PARTS]), pick(NAMES)),
        )

    def make_demand_rows(part: str, captured_at: datetime) -> list[tuple]:
        counts = pick(
            [[0] * 30 + [9], [0, 1, 2, 3, None], [1], [5] * 20 + [90], [-2, 0]]
        )
        lookback_days = pick([5, 100, 200, 380])
        days = [None, *range(lookback_days, pick([-3, 0, 40]), -1), 7, 0]
        return [
            (part, day if day is None else days_ago(day), pick(counts), captured_at)
            for day in days
            if rng.random() < 0.9
        ]

    def distinct_keys(n_samples: int, *pools: list) -> list[tuple]:
        return sorted({tuple(map(pick, pools)) for _ in range(n_samples)})

    timestamps = [random_timestamp() for _ in range(60)]
    tables = {
        "snapshots": [
            (*key, random_timestamp(), None, pick([None, "", "<p>é"]))
            for key in distinct_keys(
                120, ["listing"] * 4 + ["chart", "", "Listing"], URLS, range(30)
            )
        ],
        "manufacturers": [(pick(NAMES),) for _ in range(6)],
        "manufacturer_edits": [
            (
                i,
                pick(["add", "add", "delete", "ADD", None]),
                pick(NAMES),
                random_timestamp(),
            )
            for i in range(60)
        ],
        "categories": [
            (
                pick(NAMES[:5]),
                pick(NAMES[:4]),
                pick([None, "z", *URLS]),
                pick([None, 0, -1, 7]),
            )
            for _ in range(30)
        ],
        "listing_rows": [
            make_listing_row(url, seq, row_no, has_next)
            for url, seq in distinct_keys(140, URLS, range(-3000, 40_000, 1500))
            for has_next in [rng.random() < 0.9]
            for row_no in range(1, pick([2, 2, 4]))
        ],
        "catalog_rows": [
            (
                url,
                product_id,
                "x",
                pick([None] * 30 + PARTS),
                pick(NAMES),
                pick(PRICES[:6]),
            )
            + (pick(STATUSES), pick(NAMES[:5]), loaded_at)
            for url, product_id, loaded_at in distinct_keys(
                260, URLS, ["", *map(str, range(25))], timestamps[:4]
            )
        ],
        "watchlist": [
            (
                i,
                pick([None, "AB-3", "AB-123", "A B-1", "OT", *PARTS[:-1]]),
                random_timestamp(),
            )
            + (pick(REQUEST_PARAMS),)
            for i in range(120)
        ],
        "offers": [
            (
                part,
                row_no,
                pick(QUANTITIES),
                pick(NAMES),
                pick(NAMES),
                pick(NAMES[:6]),
                captured_at,
            )
            for part, captured_at in distinct_keys(50, PARTS, timestamps)
            for row_no in range(1, pick([3, 6, 25, 25]))
        ],
        "demand": [
            row
            for key in distinct_keys(30, PARTS, timestamps)
            for row in make_demand_rows(*key)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables
