"""Small input tables covering edge cases.

All data is synthetic, including the people, reviews, chat turns and intentionally
malformed lines.
"""

import math
import uuid
from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tablecast.sources.inputs import SCHEMAS
from tests.helpers import make_arrow_table

BIG_ID = 2**62 + 1
NOON = datetime(2024, 6, 15, 12)

# This local time does not exist in America/New_York because of the spring DST transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 999_999)


def write(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / ".draft"
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_input_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each input table as two files. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        for start in (0, 1):
            write(data_dir, table_name, tables.get(table_name, [])[start::2])
    return str(data_dir)


def _add_ids_and_duplicates(rows: list[tuple], resent: int = 0) -> list[tuple]:
    """Prepend an id to each row, then append duplicates of the first ``resent`` rows."""
    rows_with_ids = [(BIG_ID + i, *row) for i, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[:resent]


def _make_postings() -> list[tuple]:
    def make_posting(cinema_id, day, ticket_type, qty, amount, days_late=0):
        loaded_at = datetime.combine(day or NOON.date(), time(23)) + timedelta(
            days_late
        )
        return cinema_id, day, ticket_type, qty, amount and Decimal(amount), loaded_at

    rows = [
        make_posting(1, date(2024, 2, 29), "Adult", 3, "32.85"),
        make_posting(1, date(2024, 2, 29), "Adult", -3, "-32.85", days_late=2),
        make_posting(None, date(2024, 6, 2), "Senior", 7, "56.00", days_late=1),
        make_posting(1, date(2023, 2, 28), "Adult", None, "16.43"),
        make_posting(1, date(2023, 2, 1), "Senior", None, "4.00"),
        make_posting(1, date(2023, 3, 1), "Senior", None, "-4.00"),
        make_posting(1, date(2023, 3, 2), "Senior", None, "4.00"),
        make_posting(1, date(2024, 3, 1), "Child", 0, "0.00"),
        make_posting(1, date(2024, 3, 2), "Child", None, None),
        make_posting(1, date(2020, 1, 1), "Child", 1, "99999999.99"),
        make_posting(1, date(2020, 1, 1), "Child", 2**40, "99999999.99"),
        make_posting(1, date(2021, 1, 1), "Child", 5, "1.00"),
        make_posting(1, date(2024, 12, 29), "Child", 1, "1.00"),
        make_posting(1, date(2024, 12, 30), "Child", 1, "1.00"),
        make_posting(1, date(2024, 8, 30), "Adult", 1, "1.00"),
        make_posting(1, date(2019, 12, 31), "Adult", 1, "1.00"),
        make_posting(2, None, "Adult", 1, "1.00"),
        make_posting(2, date(1970, 1, 1), None, None, "10.95"),
        *[
            make_posting(2, NOON.date(), ticket_type, None, "9.00")
            for ticket_type in ("adult", "Child ", "", "É😀")
        ],
    ]
    for offset in range(150):
        day = date(2024, 6, 30) - timedelta(offset)
        if offset % 11:
            qty = 40 + offset * 7 % 13 + 9 * day.weekday()
            rows.append(make_posting(BIG_ID, day, "Adult", qty, "5.00"))
        if day.weekday() >= 5:
            rows.append(
                make_posting(BIG_ID, day, "Child", offset % 5 - 2, None, days_late=20)
            )
        if offset < 70:
            rows.append(make_posting(-3, day, "Senior", 0, "0.00"))
            rows.append(make_posting(-3, day, "Adult", -4, "-1.00"))
    return _add_ids_and_duplicates(rows, resent=30)


_REVIEW_TEXTS = [
    ("en", "Not good, NOT... bad! never\tawful; no no good. It isn't good."),
    ("fr", "Très BON café!  Pas bon?! L'écran était génial.\n\n...\nBon. Bon. Bon."),
    (
        "fr",
        "ge\N{COMBINING ACUTE ACCENT}nial, E\N{COMBINING ACUTE ACCENT}CRAN, mauvais",
    ),
    ("FR", "Très bon"),
    (None, "bon good 𝐀𝐁 ½ ² 映画 good😀good"),
    ("en", ""),
    ("fr", ""),
    ("en", " \n ?!... \t"),
    ("en", None),
    (
        "en",
        "I'D CALL it {review} {0} 100% \\ _ $1 ${x} <review>. I’d call. Row 😀, wait\nminutes",
    ),
    ("en", "a b. c d. e f. g h"),
    (
        "en",
        "One.\r\nTwo two.\tThree. \N{NO-BREAK SPACE}Four two!   Which row? row 12, ReFuNd ",
    ),
    ("de", "Gut. " + "good word here. " * 2_500 + "The end is awful"),
    ("en", "good bad okay"),
]


def _make_reviews() -> list[tuple]:
    names = ["Guest", "Guest", "guest ", None, "", "Zoé", "O'Neil"]
    emails = ["a@example.org", " A@example.org ", None, "", " ", "b@example.org"]
    dates = [
        DST_GAP_TIMESTAMP,
        datetime(2023, 12, 31, 23, 59, 59),
        None,
        datetime(2024, 1, 1),
    ]
    dates.append(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    offers = [None, None, "", None, "Two for one"]
    cinema_ids = [1, None, BIG_ID]
    ratings = [1, 5, None, 9]
    return _add_ids_and_duplicates(
        [
            (
                cinema_ids[n % 3],
                dates[n % 5],
                names[n // 2 % 7 if n < 28 else n % 3],
                emails[n % 6],
                *_REVIEW_TEXTS[n % len(_REVIEW_TEXTS)],
                ratings[n % 4],
                offers[n // 3 % 5],
            )
            for n in range(5 * len(_REVIEW_TEXTS))
        ]
    )


_UPLOAD_LINES = [
    "2024-02-29,Adult,2,21.90",
    "2023-02-29,Adult,2,21.90",
    "ticket_date,ticket_type,qty,total_amount",
    " ticket_date ",
    None,
    "",
    "   ",
    "\t",
    ",,,",
    "a,b,c",
    "2024-01-01,Adult,1,1.00,",
    "2024-01-01,Adult,1,1.00,,,",
    " 0001-01-01 , Étudiant , -2.5 , -0.005 ",
    "1582-10-10,Adult,,",
    "0000-01-01,Adult,1,1",
    "2024-1-5,Adult,1,1",
    "2024-01-05\n,Adult,1,1",
    "2024-01-05, ,x,x",
    "2024-01-05,Adult,1e2,x",
    "2024-01-05,Adult,+1,1",
    "2024-01-05,Adult,1.,1",
    "2024-01-05,Adult,١,1",
    "2024-01-05,Adult,1,1\n",
    "2024-01-05,Adult,1,.5",
    "2024-01-05,Adult,9223372036854775807.4,99999999.994",
    "2024-01-05,Adult,9223372036854775807.5,1",
    "2024-01-05,Adult,-9223372036854775808,99999999.995",
    f"2024-01-05,Adult,{'0' * 60}7.4{'9' * 60},-0.00{'4' * 70}",
    f"2024-01-05,Adult,{'9' * 60},1",
]

_CLIENTS = [
    ("Ann", "Lee", "female", "no", "Kent", 30, 1, 22.5, 1_000.0),
    ("Ann", "Lee", "female", "no", "Kent", 30, 1, 22.5, 1_000.0),
    ("Bo", None, "male", "yes", "kent", 30, 1, math.nan, 0.0),
    (None, "", "male ", "yes", "", 30, 1, math.inf, 9_000.0),
    ("Cy", "Wu", None, None, None, None, 1, None, 500.0),
    ("Di", "Wu", "", None, "😀", None, 1, 0.0, -700.0),
    (
        "Ed",
        "Wu",
        "Female",
        "YES",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        124,
        1,
        31.0,
        math.nan,
    ),
    ("Flo", "Wu", "other", "no", "Éire", 50, None, 28.0, math.inf),
    ("Gil", "Wu", "male", "No", "Kent", 51, 1, 29.0, None),
]

_PREVIOUS_NOON = NOON - timedelta(1)
_CHANGE_FEED = [
    (BIG_ID + 7, "Flo", None, None, "no", "Kent", 51, 2, None, 10.0, NOON, NOON),
    (None, "No", "Id", "male", "no", "Kent", 20, 0, 20.0, 1.0, NOON, NOON),
    (5, "New", "One", "male", "sometimes", "Avon", 20, 0, 20.0, 1.0, NOON, NOON),
    (5, "New", "Two", "male", "no", "Avon", 21, 0, math.nan, 2.0, NOON, NOON),
    (
        5,
        "New",
        "Old",
        "x",
        "no",
        "Fife",
        22,
        0,
        20.0,
        3.0,
        _PREVIOUS_NOON,
        NOON + timedelta(9),
    ),
    (BIG_ID, *_CLIENTS[0], _PREVIOUS_NOON, NOON),
]

_CREATED_ON = DST_GAP_TIMESTAMP.replace(tzinfo=timezone.utc)
_VERSION_REQUESTS = [
    ("model", "m", "v1", _CREATED_ON, False, None),
    ("model", "m", "v1", _CREATED_ON, True, "tie"),
    ("model", "m", "V1", _CREATED_ON + timedelta(1), None, None),
    ("model", "m", None, _CREATED_ON + timedelta(2), False, None),
    ("model", "m", f"auto-{BIG_ID + 3}", _CREATED_ON - timedelta(1), False, None),
    ("dataset", "m", "v1", _CREATED_ON, True, None),
    ("dataset", "m", "a" * 128, _CREATED_ON, True, None),
    ("dataset", "m", "0_.-", _CREATED_ON, False, None),
    *[
        ("forecast", "", name, _CREATED_ON, True, None)
        for name in ("", "a" * 129, "_a", "v1\n", "é")
    ],
]

TABLES = {
    "ticket_sales": _make_postings(),
    "ticket_uploads": _add_ids_and_duplicates(
        [(1, "week.csv", line) for line in _UPLOAD_LINES], resent=3
    ),
    "customer_reviews": _make_reviews(),
    "offer_updates": _add_ids_and_duplicates(
        [
            ("Guest", "first", NOON),
            ("Guest", "tied, later id", NOON),
            ("Guest", "older, arrives last", _PREVIOUS_NOON),
            ("Zoé", "soon withdrawn", _PREVIOUS_NOON),
            ("Zoé", None, NOON),
            (None, "for nobody", NOON),
            ("", "for the empty name", NOON),
            ("Unknown", "for a stranger", NOON),
        ],
        resent=3,
    ),
    "policyholders": _add_ids_and_duplicates(_CLIENTS),
    "policyholder_feed": _add_ids_and_duplicates(_CHANGE_FEED, resent=3),
    "version_log": _add_ids_and_duplicates(_VERSION_REQUESTS, resent=3),
    "text_models": [
        ("a", "COMPLETE"),
        ("b'$", "COMPLETE"),
        ("a", "EMBED"),
        ("c", "complete"),
        ("d", None),
    ],
    "sentiment_terms": [
        ("good", 2),
        ("bad", -2),
        ("awful", -4),
        ("okay", 0),
        ("no", -1),
        ("Great", 3),
    ],
    "glossary_terms": [
        ("bon", "fr", "en", "good"),
        ("pas", "fr", "en", "not"),
        ("très", "fr", "en", "bon"),
        ("café", "fr", "en", "café"),
        ("génial", "fr", "en", "Really good. It's ${good} \\ 😀"),
        ("mauvais", "fr", "en", ""),
        (" ", "fr", "en", "not a word"),
        ("good", "en", "fr", "bon"),
        ("gut", "de", "en", "good"),
    ],
    "review_questions": [
        (1, "Which ROW, which room?"),
        (2, "?"),
        (3, "Was the end good?"),
    ],
    "conversations": [
        (1, 10, "user", "later"),
        (1, 2, "user", "b"),
        (1, 2, "user", "b"),
        (1, 2, "user", "B\n😀"),
        (1, 2, None, ""),
        (1, None, "assistant", "last"),
        (1, 3, "user", None),
        (2, 1, "user", None),
    ],
    "lineitem": [
        (1, 1, 1, 1, 1.0, price, discount, 0.08, "A", None, DST_GAP_TIMESTAMP)
        for price, discount in [
            (10.0, 0.1),
            (10.0, 0.1),
            (None, 0.1),
            (math.nan, 0.0),
            (3.0, -1.5),
        ]
    ],
}
