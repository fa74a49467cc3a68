import math
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from revtide.functions.companies import (
    SectorRule,
    display_name,
    group_name_for_rank,
    group_rank,
    is_company_code,
    ticker,
)
from revtide.functions.documents import DocumentSchema
from revtide.functions.months import (
    latest_due_period,
    is_month,
    period_to_month,
    month_to_period,
    periods_between,
)
from revtide.functions.numbers import (
    growth,
    median_of_sorted,
    parse_decimal,
    round_to_tenths,
    round_to_bigint,
    unit_divisor,
)
from revtide.functions.site import DEFAULT_SITE, Site, listing_url
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, request):
    """Yield a function that evaluates an expression over values of column ``x``, with and without ANSI mode."""

    def evaluate_expression(expression, data_type, values):
        rows = (
            spark.createDataFrame(list(enumerate(values)), f"n int, x {data_type}")
            .select("n", expression)
            .collect()
        )
        return [result for _, result in sorted(rows)]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate_expression


def assert_maps(evaluate, expression, data_type, cases):
    assert dict(zip(cases, evaluate(expression, data_type, cases))) == cases


def test_month_is_due_from_tenth_of_next_month(evaluate):
    cases = {
        date(2026, 7, 9): "2026-05",
        date(2026, 7, 10): "2026-06",
        date(2026, 1, 9): "2025-11",
        date(2026, 1, 10): "2025-12",
    }
    assert_maps(evaluate, period_to_month(latest_due_period("x")), "date", cases)


def test_month_to_period_round_trip(evaluate):
    months = ["0001-01", "0999-12", "2026-10", "9999-12", None]
    assert evaluate(period_to_month(month_to_period("x")), "string", months) == months


def test_periods_between_is_empty_when_end_precedes_start(evaluate):
    assert_maps(
        evaluate,
        periods_between(lit(5), col("x")),
        "int",
        {7: [5, 6, 7], 5: [5], 3: [], None: []},
    )


def test_month_and_code_validation_requires_full_match(evaluate):
    months = ["2026-12", "2026-13", "2026-1", "2026-01\n", None]
    assert evaluate(is_month("x"), "string", months) == [True, *[False] * 4]
    codes = ["0050", "123456", "123", "1234567", " 1001", "1001\n", "１００１", None]
    assert evaluate(is_company_code("x"), "string", codes) == [True, True, *[False] * 6]


def test_parse_decimal_accepts_only_finite_ascii_decimals(evaluate):
    valid_cases = {
        "0": 0.0,
        "-5": -5.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "1e-400": 0.0,
    }
    invalid_inputs = [
        "",
        "-",
        ".",
        "nan",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "-1e999",
        "1 ",
        "１",
        None,
    ]
    assert_maps(
        evaluate,
        parse_decimal("x"),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_growth_is_null_for_zero_or_null_base(evaluate):
    assert_maps(
        evaluate,
        growth(lit(50.0), "x"),
        "double",
        {25.0: 100.0, -100.0: -150.0, 0.0: None, None: None},
    )


def test_amounts_round_half_to_even(evaluate):
    assert_maps(
        evaluate,
        round_to_bigint("x"),
        "double",
        {2.5: 2, 3.5: 4, -2.5: -2, 1e30: None, None: None},
    )


def test_round_to_tenths_matches_python_round(evaluate):
    rng = random.Random(1)
    near_ties = [step / 20 for step in range(-2001, 2001)]
    adjacent_floats = [
        math.nextafter(value, limit)
        for value in near_ties
        for limit in (-math.inf, math.inf)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10**exponent
        for exponent in range(-3, 20)
        for _ in range(200)
    ]
    values = [*near_ties, *adjacent_floats, *random_values, 1e308]
    assert evaluate(round_to_tenths("x"), "double", values) == [
        round(value, 1) for value in values
    ]


def test_median_of_sorted(evaluate):
    arrays = [[], [1.0], [1.0, 4.0], [1.0, 2.0, 9.0]]
    assert evaluate(median_of_sorted("x"), "array<double>", arrays) == [
        None,
        1.0,
        2.5,
        2.0,
    ]


def test_unit_divisor(evaluate):
    assert_maps(
        evaluate,
        unit_divisor("x"),
        "string",
        {"b": 1e6, None: 1e6, "e": 1e5, "k": 1.0, "B": None, "": None},
    )


def test_first_matching_sector_rule_takes_precedence(evaluate):
    cases = {
        "메모리 모듈": "메모리",
        "서버용 메모리": "메모리",
        "메모리 컨트롤러": "팹리스(비메모리)",
        "파운드리/OSAT": "파운드리",
        "CHIP": "팹리스(비메모리)",
        "OSAT·서버": "후공정(OSAT)",
        "MEMS": "AI서버 / EMS",
        "osat": "기타",
        unicodedata.normalize("NFD", "메모리"): "기타",
        None: "기타",
    }
    assert_maps(evaluate, group_name_for_rank(group_rank("x")), "string", cases)


def test_custom_sector_rules(evaluate):
    rules = [SectorRule("ships", any_of=("해운",), none_of=("연안",))]
    cases = {"원양 해운": "ships", "연안 해운": "기타"}
    assert_maps(
        evaluate, group_name_for_rank(group_rank("x", rules), rules), "string", cases
    )


def test_display_name_and_ticker(evaluate):
    assert_maps(
        evaluate,
        display_name("x", lit("甲")),
        "string",
        {"가": "가", " ": " ", "": "甲", None: "甲"},
    )
    assert_maps(
        evaluate,
        ticker(lit("1001"), "x"),
        "string",
        {"sii": "1001.TW", "SII": "1001.TWO", None: "1001.TWO"},
    )


def test_listing_url_round_trip(evaluate):
    url = "https://mirror.example/nas/t21/otc/t21sc03_115_5_1.html"
    url_col = listing_url(lit("https://mirror.example"), lit("otc"), "x", lit("1"))
    assert evaluate(url_col, "string", ["2026-05"]) == [url]
    assert evaluate(struct(*DEFAULT_SITE.url_parts("x").values()), "string", [url]) == [
        ("2026-05", "otc", "1", 1)
    ]


def test_is_listing_url_accepts_only_configured_site_urls(evaluate):
    url = "https://filings.example/nas/t21/sii/t21sc03_99_12_0.html"
    invalid_urls = [
        url.replace(*replacement)
        for replacement in (
            ("_12_", "_13_"),
            ("_12_", "_01_"),
            ("s.e", "sxe"),
            ("sii", "pub"),
        )
    ]
    assert evaluate(
        DEFAULT_SITE.is_listing_url("x"), "string", [url, *invalid_urls]
    ) == [True, False, False, False, False]
    assert evaluate(
        Site(markets=("pub",)).is_listing_url("x"), "string", [url, invalid_urls[-1]]
    ) == [False, True]


def test_document_must_be_single_json_object(evaluate):
    schema = DocumentSchema("n int", "items", "a string")
    # Synthetic, intentionally malformed inputs.
    malformed = [
        None,
        "",
        "null",
        "1",
        "[{}]",
        "{",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        "{} x",
        "{'n':1}",
        '{"n":NaN}',
    ]
    cases = {
        "{}": True,
        ' {"n": "text", "other": []}\n': True,
        '{"items": 5}': True,
    } | dict.fromkeys(malformed, False)
    assert_maps(evaluate, schema.parse("x").isNotNull(), "string", cases)


def test_invalid_array_element_does_not_affect_other_records(evaluate):
    schema = DocumentSchema("n int", "items", "a string")
    cases = {
        '{"items": [{"a": 1}, null, {"a": "x"}]}': ["1", None, "x"],
        '{"items": [7, {"a": 1}, [{"a": 2}], "", {"a": "x"}], "n": 1}': [
            None,
            "1",
            None,
            None,
            "x",
        ],
        '{"items": {"a": 1}}': None,
        '{"items": [{"a": 1}, 7': None,
    }
    assert_maps(evaluate, schema.records("x", schema.parse("x"))["a"], "string", cases)
