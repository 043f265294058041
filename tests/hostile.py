"""A small, fully synthetic test dataset of edge cases and malformed values."""

import csv
import io
import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from adrank.sources.tables import TABLE_SCHEMAS
from tests.support import INF, write_parquet

BOM = "\N{BYTE ORDER MARK}"

ADVERTISERS = ["HOT"] * 6 + [
    "A",
    "B",
    "TWICE",
    "a",
    " A",
    "É",
    "x' OR '1'='1",
    "GONE",
    "",
    None,
]
ACTIVE_ADVERTISERS = [
    "HOT",
    "A",
    "B",
    "TWICE",
    "TWICE",
    " GONE",
    "é",
    "x' OR '1'='1",
    "IDLE",
    "",
    None,
]

EDGE_CASE_PRODUCTS = [
    *["007301", "48e117", "NA", "null", "#1", " p01", "p01 ", " ", "P01", "x" * 4000],
    *['kit "duo", 2', '"', "a\\b", "a\\", "tab\there", "two\nlines", "cr\r\nlf"],
    *["café", "cafe\N{COMBINING ACUTE ACCENT}", "ｚｋ", "\U0001f6d2"],
]
PRODUCTS = (
    [f"p{number:02d}" for number in range(30)] + ["p00"] * 10 + EDGE_CASE_PRODUCTS
)

EVENT_TYPES = (
    ["impression"] * 12 + ["click"] * 8 + ["hover", "Click", "click ", "", None]
)

DAYS = [
    date(2024, 4, 27) + timedelta(days=offset)
    for offset in (0, 3, 4, 5, 6, 8, 20, 24, 25, 26, 27, 28, 30, 31, 33, 34)
]
OUTLIER_DATES = [date(1970, 1, 1), date(2024, 4, 1), date(2025, 5, 9), None]

RAW_DATE_STRINGS = (
    ["2024-06-01"] * 6 + ["2024-06-02"] * 6 + ["2024-6-2", "2024-06-03", "2024-05-26"]
)
RAW_DATE_STRINGS += [
    "2024-06-31",
    "01/06/2024",
    "NaT",
    "2024-06-01 10:00",
    " 2024-06-01",
]
RAW_DATE_STRINGS += ["2024-06", ""]


def write_empty_tables(output_dir: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(output_dir / f"{name}.parquet", [], schema)


def _random_time_near_run(rng: random.Random, day: date) -> datetime:
    """Return a timestamp at, close to, well before or well after the run that loads ``day``."""
    seconds = rng.choice(
        [-90_000] * 4 + [-50_000, -3_600, -1e-6, 0, 1e-6, 59.9, 4_000, 300_000]
    )
    return datetime.combine(day + timedelta(days=1), time(16)) + timedelta(
        seconds=seconds
    )


def _random_event(rng: random.Random) -> tuple:
    day = rng.choice(DAYS)
    event_date = rng.choice(OUTLIER_DATES) if rng.random() < 0.03 else day
    product = rng.choice([*PRODUCTS, "", None])
    return rng.choice(ADVERTISERS), product, event_date, _random_time_near_run(rng, day)


def _random_stored_keys(rng: random.Random, num_days: int) -> list[tuple]:
    stored_days = [date(2024, 4, 21 + i) for i in range(num_days) if i != num_days - 3]
    advertisers = [advertiser for advertiser in ADVERTISERS if advertiser is not None]
    return [
        (rng.choice(stored_days), rng.choice(advertisers), rng.choice(PRODUCTS))
        for _ in range(600)
    ]


def _random_ctr_measures(rng: random.Random) -> tuple:
    clicks = rng.randrange(3)
    impressions = rng.randrange(4)
    ctr = clicks / impressions if impressions else INF if clicks else None
    return (
        clicks,
        impressions,
        rng.choice([ctr] * 8 + [float("nan"), None, INF, -INF, 0.33, -0.0]),
    )


def _random_deliveries(rng: random.Random) -> list[tuple]:
    files = [
        (feed, _random_csv_body(rng, feed))
        for feed in ["ads_views", "product_views"] * 14
    ]
    files += [files[0], files[0], files[3], ("product_views", files[0][1])]
    files += [
        ("ads_views", body) for body in ("", "", "\n\n", BOM, "advertiser_id,date\n")
    ]
    files += [
        ("ads_views", '"advertiser_id,product_id,type,date\nA,p,click,2024-06-01')
    ]
    files += [("another_feed", files[1][1])]
    names = [f"in box/{rng.random():.6f}+%20é_{i}.csv" for i in range(len(files))]
    return [
        (name, feed, datetime(2024, 6, 1, rng.randrange(6)), body)
        for name, (feed, body) in zip(names, files)
    ]


def _random_csv_body(rng: random.Random, feed: str) -> str:
    header = ["advertiser_id", rng.choice(["product_id"] * 9 + ["sku"]), "date"]
    header += ["type"] * (feed == "ads_views") + ["note"] * (rng.random() < 0.3)
    rng.shuffle(header)
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    choices = {
        "advertiser_id": ADVERTISERS,
        "type": EVENT_TYPES,
        "date": RAW_DATE_STRINGS,
    }

    def format_row(fields: list) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def generate_line() -> str:
        line = format_row(
            [rng.choice(choices.get(name, [*PRODUCTS, ""])) for name in header]
        )
        malformed = [
            '"' + line,
            line + ",x",
            line[:-9],
            line + '"',
            "",
            " ",
            format_row(header),
        ]
        return rng.choice(malformed) if rng.random() < 0.15 else line

    lines = (
        [""] * rng.randrange(2)
        + [format_row(header)]
        + [generate_line() for _ in range(60)]
    )
    newline = rng.choice(["\n", "\r\n"])
    return rng.choice(["", BOM]) + newline.join(lines) + rng.choice(["", newline])
