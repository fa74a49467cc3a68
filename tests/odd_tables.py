"""Small edge-case datasets for every input table. All data is synthetic, and the corrupted text is intentional."""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from revtide.operators.pages import COLUMN_LABELS
from tests.landed import (
    HEADER,
    answer,
    make_api_record,
    html_row,
    make_listing_html,
    with_sequential_ids,
    page,
    run,
)
from tests.support import add_months, make_revenue_series

CODES = ["0070", "00070", "1001", "1002", "1003", "2001", "999999"]
EDGE_CASE_CODES = [
    None,
    "",
    " 1001",
    "1001\n",
    "123",
    "1234567",
    "１００１",
    "12A4",
    "7777",
]
MALFORMED_MONTHS = [
    None,
    "",
    "2026-3",
    "2026-13",
    "2026-00",
    " 2026-01",
    "2026-01\n",
    "2026-01-01",
    "115/04",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " 가나 ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash",
    "#1",
    '""',
]
SECTORS = [
    None,
    "",
    "메모리 컨트롤러",
    "서버용 메모리",
    unicodedata.normalize("NFD", "메모리"),
    "CHIP",
    "osat",
    "OSAT",
    "MEMS",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    tables = {
        "collector_runs": _make_collector_runs(),
        "raw_pages": with_sequential_ids("page_id", _make_raw_pages()),
        "raw_api": with_sequential_ids("response_id", _make_api_responses()),
        "watchlist": with_sequential_ids(
            "entry_no",
            _make_watchlist_entries(
                rng, CODES[1:] * 2 + EDGE_CASE_CODES[:-1] + ["3001"]
            ),
        ),
        "watchlist_files": with_sequential_ids("file_id", _make_documents(rng)),
        "revenue_history": _generate_history(rng),
        "revenue_updates": _make_updates(rng),
        "favorites": [
            {"viewer_id": rng.randrange(6), "code": rng.choice(CODES + EDGE_CASE_CODES)}
            for _ in range(60)
        ],
        "view_requests": with_sequential_ids(
            "request_id", (_make_view_request(rng) for _ in range(150))
        ),
        "backfill_requests": with_sequential_ids(
            "backfill_id", (_make_backfill_request(rng) for _ in range(60))
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_history(rng):
    def random_revenues(count, edge_values=()):
        return [
            rng.choice([rng.randrange(900, 1100) for _ in range(12)] + [*edge_values])
            for _ in range(count)
        ]

    rows = [
        *make_revenue_series("0070", "2021-01", [400] * 62),
        *make_revenue_series("00070", "2021-01", [400] * 61 + [400.5]),
        *make_revenue_series("1001", "2020-12", random_revenues(63)),
        *make_revenue_series(
            "1002",
            "2022-06",
            random_revenues(44, [None, None, 0, -250, 2.5, 3.5, 1_000_000]),
        ),
        *make_revenue_series("1003", "2019-01", [5, 7, *[None] * 30, 0, 0, -1]),
        *make_revenue_series("2001", "2026-02", [-0.4]),
        *make_revenue_series(
            "999999", "2024-01", [2000] * 12 + [2003, 2005, 2007, 2001, 1999, 1997]
        ),
    ]
    entries = _make_watchlist_entries(rng, [row["code"] for row in rows])
    return [
        row | entry for row, entry in zip(rows, entries) if row["date"] != "2025-08"
    ]


def _make_watchlist_entries(rng, codes):
    return [
        {
            "code": code,
            "market": rng.choice(["sii", "otc", "SII", "", None]),
            "name_zh": rng.choice(["虛構", *EDGE_CASE_NAMES]),
            "name_ko": rng.choice(EDGE_CASE_NAMES),
            "sector": rng.choice(SECTORS),
        }
        for code in codes
    ]


def _make_documents(rng):
    def make_json(codes, **json_options):
        return json.dumps(
            {
                "companies": [
                    None,
                    5,
                    {"name_ko": "x"},
                    *_make_watchlist_entries(rng, codes),
                ],
                "extra": {},
            },
            **json_options,
        )

    valid_bodies = [
        make_json(CODES * 2),
        make_json(CODES[:2] + EDGE_CASE_CODES[4:], indent=1, ensure_ascii=False),
    ]
    invalid_bodies = [
        None,
        "",
        "{}",
        "[]",
        "null",
        '{"companies": {"code": "1001"}}',
        make_json(CODES)[:-3],
    ]
    return [
        {"body": body}
        for body in [
            *valid_bodies,
            *invalid_bodies,
            make_json(CODES) + "}",
            f"[{make_json(CODES)}]",
        ]
    ]


def _random_timestamp(rng):
    day = datetime(
        rng.choice([2025, 2026]), rng.choice([1, 3, 5]), rng.choice([1, 9, 10, 11])
    )
    return day + rng.choice(
        [
            timedelta(0),
            timedelta(hours=2, minutes=30),
            timedelta(days=1, microseconds=-1),
        ]
    )


def _make_updates(rng):
    months = [
        "2018-12",
        "2024-11",
        "2024-12",
        "2025-08",
        "2026-01",
        "2026-02",
        "2026-03",
        "2026-04",
        "2031-01",
    ]
    revenues = [400.0] * 8 + [
        401.0,
        5000.0,
        5000.0,
        0.0,
        -3.5,
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    rows = (
        {
            "fetched_at": _random_timestamp(rng),
            "origin": rng.choice(["pages", "api"]),
            "date": rng.choice(months * 6 + MALFORMED_MONTHS),
            "code": rng.choice(CODES * 5 + ["0070"] * 20 + EDGE_CASE_CODES),
            "name_zh": rng.choice(EDGE_CASE_NAMES),
            "market": rng.choice(["sii", None]),
            "revenue": rng.choice(revenues),
        }
        for _ in range(700)
    )
    updates = with_sequential_ids("update_id", rows)
    return updates + rng.choices(updates, k=100) + updates[:3] * 50


def _make_view_request(rng):
    return {
        "viewer_id": rng.choice([None, 1]),
        "requested_at": _random_timestamp(rng),
        "code": rng.choice(CODES * 4 + EDGE_CASE_CODES),
        "unit": rng.choice(["b", "e", "k", None, None, "B", ""]),
        "start_month": rng.choice(
            [
                "2000-01",
                "2025-06",
                "2025-08",
                "2026-02",
                "2026-03",
                "2025",
                "z",
                *MALFORMED_MONTHS,
            ]
        ),
    }


def _make_backfill_request(rng):
    return {
        "requested_on": date(2026, rng.choice([1, 2, 7]), rng.choice([1, 9, 10, 28])),
        "code": rng.choice(CODES + EDGE_CASE_CODES),
        "start_month": rng.choice(
            ["2025-11", "2025-12", "2026-01", "2027-01", *MALFORMED_MONTHS]
        ),
    }


def _make_collector_runs():
    return [
        run(1, "2026-04-09T23:59:59", "2026-01"),
        run(2, "2026-04-10T00:00:00", "2026-01", "auto"),
        run(3, "2026-06-10", "2025-07", "pages"),
        run(5, "2026-06-11", "2026-02"),
        run(6, "2026-06-12", "2026-02", "api"),
        run(7, "2026-07-10", "2027-01"),
        run(8, "2026-07-11", "2020-09"),
        run(9, "2026-07-12"),
        run(10, "2026-07-13", "2025-12"),
    ]


def _make_raw_pages():
    edge_case_numbers = [
        "-",
        "",
        "nan",
        "1d",
        "Infinity",
        "1e999",
        "0x10",
        "１２",
        "1 2",
        "+.5e1",
        "1,2,3",
        "0",
        "-7.",
    ]
    full_listing = make_listing_html(
        (
            "1001",
            "甲",
            "1,200",
            "1,000",
            "600",
            "20.00",
            "55.5",
            "9",
            "0",
            "1.0",
            "a &amp; b<br>c",
        ),
        ("1002", "乙", "50", "-100", "", "-150.00", "3", "10", "5", "100.02", "&nbsp;"),
        ("0070", "", "8", "399.5", "401"),
        ("合計", "", "1,258"),
        header=COLUMN_LABELS.values(),
    )
    two_level_header = (
        "<TABLE><TR><TD>outer<TABLE BORDER=1><TR><TH ROWSPAN='2'>公司代號<TH title=\"a>b\" colspan = 2>單月"
        "<TR><TH>當月營收<TH>當月營收<TR><TR><TD rowspan=2> <b>20</b>01　<TD>7<TD>8<TR><TD>9</TABLE>rest</TABLE>"
    )
    plain_header = f"<table><td colspan=3>title{html_row(('1003', '丙', '1'))}{html_row(HEADER)}<tr><td>3001<td>丁<td>4"
    thead_header = f"<table><thead>{html_row(HEADER[::-1])}</thead><tbody>{html_row(('6', '戊', '00070'), 'th')}</table>"
    overflowing_rowspan = "<table><tr><td>a<td>b<td rowspan=9>c<tr><td>d</table><!-- <table><tr><td>hidden</table> -->"
    invalid_big5 = (
        make_listing_html(("999999", "己@", "31"))
        .encode("big5")
        .replace(b"@", b"\xff\xff")
    )
    return [
        page(1, "2026-03", full_listing),
        page(
            2,
            "2026-03",
            make_listing_html(
                ("7777", "庚", "1"),
                *((code, "庚", "2") for code in EDGE_CASE_CODES[4:]),
            ),
        ),
        page(3, "2026-05", full_listing, encoding="big5"),
        page(4, "2026-04", full_listing),
        page(
            5,
            "2026-04",
            make_listing_html(("1001", "鏡", "11"), ("1003", "鏡", "12")),
            host="mirror",
        ),
        page(5, "2026-04", "<p>blocked</p>" + overflowing_rowspan),
        page(
            5,
            "2026-04",
            make_listing_html(
                ("1001", "主", "13"), ("1001", "主", "14"), ("1002", "主", "15")
            ),
            suffix="1",
        ),
        page(
            5,
            "2026-04",
            make_listing_html(("2001", "鏡", "16")),
            suffix="1",
            host="mirror",
        ),
        page(
            5,
            "2026-04",
            make_listing_html(*(("1002", "櫃", text) for text in edge_case_numbers)),
            market="otc",
        ),
        page(5, "2026-04", full_listing, market="otc", status=503),
        page(5, "2026-04", full_listing, market="otc", status=None),
        page(5, "2026-04", "") | {"content": None},
        page(5, "2026-04", "")
        | {"content": make_listing_html(("1001", "短", "1")).encode().rjust(499)},
        page(6, "2026-05", full_listing),
        page(8, "2026-06", full_listing),
        page(
            10,
            "2026-06",
            two_level_header
            + thead_header
            + make_listing_html(("1001", "x"), header=HEADER[:2])
            + plain_header,
        ),
        page(10, "2026-06", invalid_big5, suffix="1"),
        page(10, "2026-02", full_listing),
        page(10, "2026-04", full_listing, market="otc"),
    ]


def _make_api_responses():
    invalid_bodies = [None, "", "<html>502</html>", "null", "402", "[]"]
    invalid_bodies += [
        '[{"status":402}]',
        '{"status":402',
        "{'status':402}",
        '{"status":402} and more',
    ]
    no_data_bodies = [
        "{}",
        '{"data":null}',
        '{"data":[]}',
        '{"data":{"a":1}}',
        '{"data":"[1]"}',
        '{"msg":"402","status":500}',
    ]
    valid_record = make_api_record("1001", "2026-03", 900)
    overrides = [
        {"revenue": value} for value in (None, "12.5", "NaN", "x", True, [1])
    ] + [{"stock_id": None}]
    overrides += [{"revenue_month": month} for month in (0, 13, 2.5, "3")] + [
        {"revenue_year": 10000},
        {"stock_id": 1002},
    ]
    months = [add_months("2026-02", offset) for offset in range(6)]
    return [
        answer(1, make_api_record("1001", "2025-08", 1)),
        *(
            {"run_id": 2, "code": None, "body": body}
            for body in invalid_bodies + no_data_bodies
        ),
        answer(
            2,
            None,
            5,
            "text",
            [valid_record],
            {},
            valid_record,
            *(valid_record | override for override in overrides),
        ),
        answer(
            2,
            make_api_record("12A4", "2026-03", 1e10),
            make_api_record("7777", "2026-03", 3),
            make_api_record("1003", "2018-01", -4),
        ),
        answer(3, make_api_record("1001", "2026-04", 1)),
        answer(5, make_api_record("1001", "2026-05", 2)),
        answer(6, *(make_api_record("1001", month, 1e10 + 1) for month in months)),
        answer(
            6,
            make_api_record("1002", "2026-05", 3000),
            make_api_record("1002", "2026-05", 4000),
        ),
        answer(6, make_api_record("1003", "2026-05", 5000), status=402),
        answer(6, status=402),
        answer(7, make_api_record("2001", "2026-06", 6)),
        answer(7, status=402),
        answer(7, make_api_record("2001", "2026-06", 2e10)),
        answer(
            8,
            make_api_record("1002", "2020-10", 7),
            make_api_record("1002", "2026-01", 8),
        ),
    ]
