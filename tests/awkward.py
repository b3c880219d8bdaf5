"""Generate a small market dataset of edge cases. All names, texts and malformed lines are synthetic.

Values are sampled from short lists so that ties, boundary values and duplicates occur often.
"""

from datetime import date, datetime, timedelta
from random import Random

from tickwake.domain import METRIC_TYPES, REVISION_TYPES, SOURCE_TYPES
from tickwake.reports.tabs import TAB_BUILDERS

START_DATE = date(2024, 4, 1)
NUM_DAYS = 130
NUM_COMPANIES = 14
MISSING_PARENT_ID = 9_000_000_000
MAX_AMOUNT = "9999999999999999.9999"

SECTORS = [
    "Steel",
    "Steel",
    "Steel",
    "steel",
    "Steel ",
    "",
    None,
    "Éole",
    "𝔼nergy",
    "ｅnergy",
]
MARKET_CAPS = [
    None,
    0,
    "1999999999.99",
    2 * 10**9,
    10**10,
    "10000000000.01",
    2 * 10**11,
    3 * 10**11,
]
PRIOR_VALUES = [100, 100, 100, 100, 64, 3, -10, 0, "0.0001", None]
NEW_VALUES = [
    "100.5",
    "99.5",
    "100.5001",
    "99.4999",
    110,
    120,
    90,
    75,
    100,
    -10,
    0,
    None,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all ten tables with their rows shuffled."""
    rng = Random(seed)
    events = _generate_events(rng)
    base_tables = {
        "companies": _generate_companies(),
        "guidance_events": events,
        "guidance_metrics": _generate_metrics(rng, len(events)),
        "source_documents": _generate_documents(rng, events),
        "price_history": _generate_prices(rng),
        "benchmark_history": _generate_benchmarks(rng),
    }
    tables = {
        name: [{"id": row_id, **row} for row_id, row in enumerate(rows, start=1)]
        for name, rows in base_tables.items()
    }
    tables["announcement_inbox"] = _generate_messages(rng, _generate_announcements(rng))
    tables["price_inbox"] = _generate_messages(
        rng, _generate_price_lines(rng, base_tables["price_history"])
    )
    tables["company_inbox"] = _generate_messages(rng, _generate_company_records(rng))
    tables["report_requests"] = _generate_requests(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _default_or_rare(rng: Random, default, *rare_values, share: float = 0.1):
    return rng.choice(rare_values) if rng.random() < share else default


def _random_date(rng: Random, margin_days: int = 0) -> date:
    return START_DATE + timedelta(
        days=rng.randrange(-margin_days, NUM_DAYS + margin_days)
    )


def _generate_companies() -> list[dict]:
    return [
        {
            "ticker": f"T{company_id}",
            "name": "n" * (201 if company_id == 3 else 200),
            "sector": SECTORS[company_id % len(SECTORS)],
            "exchange": None if company_id % 2 else "𝔼" * 20,
            "market_cap_usd": MARKET_CAPS[company_id % len(MARKET_CAPS)],
            "created_at": None if company_id % 3 else "2024-03-31 02:30:00",
        }
        for company_id in range(1, NUM_COMPANIES + 1)
    ]


def _generate_events(rng: Random) -> list[dict]:
    """Generate events, with none for the last company and one announcement repeated 40 times."""
    keys = [
        (rng.randrange(1, NUM_COMPANIES), _random_date(rng, 20)) for _ in range(220)
    ]
    keys += [(1, date(2024, 5, 4))] * 40 + [(MISSING_PARENT_ID, date(2024, 5, 6))] * 2
    return [
        {
            "company_id": company_id,
            "announcement_date": day,
            "fiscal_year": _default_or_rare(rng, 2024, None),
            "fiscal_quarter": rng.choice([None, 2]),
            "source_type": _default_or_rare(
                rng, rng.choice(SOURCE_TYPES), None, "8-k", ""
            ),
            "filing_timestamp": rng.choice([None, "2024-03-10 02:30:00.000001"]),
            "created_at": _default_or_rare(rng, f"{day} 12:00:00", None),
        }
        for company_id, day in keys
    ]


def _random_metric(rng: Random) -> dict:
    metric = {
        "metric_type": _default_or_rare(
            rng, rng.choice(METRIC_TYPES), "NET_debt x", share=0.03
        ),
        "prior_value": rng.choice(PRIOR_VALUES),
        "new_value": rng.choice(NEW_VALUES),
        "revision_type": _default_or_rare(
            rng, None, *REVISION_TYPES, "Raised", "", share=0.2
        ),
        "pct_change": _default_or_rare(rng, None, 10, -5),
        "abs_change": _default_or_rare(rng, None, 10, -1),
        "unit": _default_or_rare(
            rng, rng.choice([None, "€" * 20]), "u" * 21, share=0.03
        ),
    }
    ranges = {
        "prior_low": "1.0002",
        "prior_high": "1.0001",
        "new_low": 1,
        "new_high": "1.1001",
    }
    edge_cases = [
        {**ranges, "prior_value": None, "new_value": None},
        {**ranges, "new_value": None, "new_high": None},
        {"prior_value": None, "prior_low": "-0.0001", "prior_high": 0, "new_value": 0},
        {"prior_value": f"-{MAX_AMOUNT}", "new_value": MAX_AMOUNT},
        {"prior_value": 200, "new_value": "2000199.9999"},
    ]
    return {**metric, **_default_or_rare(rng, {}, *edge_cases, share=0.15)}


def _generate_metrics(rng: Random, num_events: int) -> list[dict]:
    event_ids = (
        [rng.randint(1, num_events) for _ in range(600)]
        + [7] * 30
        + [MISSING_PARENT_ID] * 3
    )
    return [{"event_id": event_id, **_random_metric(rng)} for event_id in event_ids]


def _generate_documents(rng: Random, events: list[dict]) -> list[dict]:
    documents = [{"event_id": MISSING_PARENT_ID, "url": url} for url in ("u1", "u2")]
    for _ in range(300):
        event_index = rng.randrange(len(events))
        created_at = datetime.fromisoformat(
            f"{events[event_index]['announcement_date']} 12:00:00"
        )
        delay = timedelta(
            hours=rng.choice([-24, 0, 168]), microseconds=rng.randint(-1, 1)
        )
        documents.append(
            {
                "event_id": event_index + 1,
                "doc_type": _default_or_rare(rng, "filing", None, "d" * 51),
                "url": _default_or_rare(
                    rng, f"u{rng.randrange(200)}", None, "", "U1", "u1 "
                ),
                "retrieved_at": _default_or_rare(rng, created_at + delay, None),
            }
        )
    return documents


def _generate_trading_days(rng: Random, halt_days: range = range(0)) -> list[date]:
    days = [
        START_DATE + timedelta(days=n) for n in range(NUM_DAYS) if n not in halt_days
    ]
    return [day for day in days if rng.random() < (0.95 if day.weekday() < 5 else 0.02)]


def _generate_prices(rng: Random) -> list[dict]:
    """Generate bars with one trading halt per company. Company 2 has no bars; 4 has a flat close."""
    bars = []
    for company_id in [1, *range(3, NUM_COMPANIES + 1), MISSING_PARENT_ID]:
        halt_start = rng.randrange(NUM_DAYS)
        for day in _generate_trading_days(
            rng, range(halt_start, halt_start + rng.randint(10, 18))
        ):
            close = rng.choice(["51.2", "51.2001", 48, 50, "52.37", "49.11", "53.3333"])
            close = _default_or_rare(rng, close, 0, "0.0001", "0.5", -3, 25, share=0.03)
            bars.append(
                {
                    "company_id": company_id,
                    "trade_date": day,
                    "high": rng.choice([None, 52, 60]),
                    "low": rng.choice([None, 40, 50]),
                    "close": 50 if company_id == 4 else close,
                    "volume": rng.choice([None, 0, 1_000, 9 * 10**18]),
                    "adj_close": _default_or_rare(rng, close, None, 25),
                }
            )
    corrections = [{**bar, "close": 50, "volume": None} for bar in rng.sample(bars, 60)]
    return bars + corrections + [bars[30]] * 200


def _generate_benchmarks(rng: Random) -> list[dict]:
    bars = [
        {
            "index_name": name,
            "trade_date": day,
            "close": _default_or_rare(
                rng, rng.choice([400, 404, "409.6", "397.77"]), 0, share=0.02
            ),
            "daily_return": rng.choice([None, "0.01", "-0.012345", *outlier_returns]),
        }
        for name, outlier_returns in {
            "SPY": [],
            "spy": ["-1.5"],
            "I" * 21: [-1],
        }.items()
        for day in _generate_trading_days(rng, range(NUM_DAYS - 4, NUM_DAYS))
    ]
    return bars + [{**bar, "close": 401} for bar in rng.sample(bars, 20)]


def _random_ticker(rng: Random) -> str | None:
    return _default_or_rare(
        rng, f"T{rng.randint(1, NUM_COMPANIES)}", None, "t1", " T1", "", "NEW"
    )


def _generate_announcements(rng: Random) -> list[dict]:
    filing = {"doc_type": "filing", "url": "u1"}
    return [
        {
            "ticker": _random_ticker(rng),
            "announcement_date": _default_or_rare(
                rng, _random_date(rng, 20), None, share=0.05
            ),
            "fiscal_year": rng.choice([None, 2025]),
            "source_type": _default_or_rare(
                rng, rng.choice([None, *SOURCE_TYPES]), "", "Other"
            ),
            "figures": _default_or_rare(
                rng, [_random_metric(rng), _random_metric(rng)], None, [], [None]
            ),
            "filings": _default_or_rare(
                rng, [filing, None], None, [], [{"doc_type": "d" * 51}]
            ),
        }
        for _ in range(120)
    ]


def _generate_price_lines(rng: Random, bars: list[dict]) -> list[dict]:
    lines = [
        f"{_random_ticker(rng) or ''},{_random_date(rng, 5)},,1,-0.5,{rng.choice([47, 55, 0.0001])},007,"
        for _ in range(80)
    ]
    placeholders = [bar for bar in bars if bar["close"] == "0.0001"]
    lines += [
        f"T{bar['company_id']},{bar['trade_date']},,,,50,," for bar in placeholders
    ]
    lines += [f"T1,2024-05-06,,,,{close},," for close in range(41, 50)]
    lines += [None, "", ",,,,,,,", "T1,2024-05-07,,,,1,", "T1,2024-05-07,,,,1,,,"]
    lines += [
        "ticker,trade_date,open,high,low,close,volume,adj_close",
        "T1,2024-05-07,,,,1,,1\n",
    ]
    bad_dates = [
        "2023-02-29",
        "2024-5-7",
        "2024-05-07 ",
        "0000-01-01",
        "２０２４-05-07",
    ]
    lines += [f"T1,{day},,,,1,," for day in bad_dates]
    bad_prices = ["", "1.", ".5", "+1", "1e2", " 1", "1.00001", "123456789", "٣", "NaN"]
    lines += [f"T1,2024-05-07,,,,{close},," for close in bad_prices]
    lines += [
        f"T5,2024-05-08,,,,50,{volume}," for volume in ["-1", "1.0", "9" * 18, "9" * 19]
    ]
    return [
        {"file_name": rng.choice([None, "a.csv"]), "raw_line": line} for line in lines
    ]


def _generate_company_records(rng: Random) -> list[dict]:
    return [
        {
            "ticker": rng.choice(
                ["T1", "T2", "t1", "NEW", "", "𝔼" * 10, "X" * 11, None]
            ),
            "name": _default_or_rare(rng, f"Name {i}", None, "n" * 201),
            "sector": rng.choice([None, "Steel", "s" * 100, "s" * 101]),
            "market_cap_usd": rng.choice(MARKET_CAPS),
        }
        for i in range(50)
    ]


def _generate_messages(rng: Random, payloads: list[dict]) -> list[dict]:
    """Wrap payloads in messages with frequent ``sent_at`` ties and some duplicate deliveries."""
    messages = [
        {
            "message_id": message_id,
            "sent_at": f"2025-01-0{rng.randint(1, 3)} 09:00:00",
            **payload,
        }
        for message_id, payload in enumerate(payloads, start=1)
    ]
    return messages + rng.sample(messages, 15)


def _generate_requests(rng: Random) -> list[dict]:
    sector_lists = [
        None,
        [],
        ["Steel", "Steel", None],
        ["", "Éole"],
        [None],
        ["Shipyards"],
    ]
    combinations = [
        (tab, sectors)
        for tab in [*TAB_BUILDERS, "Data", None]
        for sectors in sector_lists * 2
    ]
    return [
        {
            "request_id": request_id,
            "tab": tab,
            "sectors": sectors,
            "metric_type": rng.choice([None, "", "eps"]),
            "window_days": rng.choice([None, 0, 1, 2, 20]),
            "revision_type": rng.choice([None, "", "all", "raised", "lowered", "All"]),
        }
        for request_id, (tab, sectors) in enumerate(combinations, start=1)
    ]
