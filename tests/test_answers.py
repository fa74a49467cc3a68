"""Check that malformed API responses are handled consistently with Python's JSON parser, using synthetic data."""

import json
import random

import pytest

from revtide.operators.answers import compute_api_coverage, extract_api_revenue
from revtide.operators.watchlist import get_submitted_companies
from tests.landed import answer, make_api_record, with_sequential_ids
from tests.plain_collector import number
from tests.support import assert_same_rows, column, table

JSON_FRAGMENTS = [
    *'{}[],:"\\ 0-.\n',
    "",
    "null",
    "true",
    "{}",
    "[]",
    '"x"',
    '"data":',
    '"status":402,',
    '"a":{"data":[1]},',
]


def make_malformed_bodies():
    """Yield valid response bodies truncated at every position, and copies with JSON fragments spliced in at random."""
    rng = random.Random(2)
    record = make_api_record("1001", "2026-03", 12)
    valid_bodies = [
        answer(0, record, record)["body"],
        answer(0, 5, record, [record], None)["body"],
        answer(0, status=402)["body"],
    ]
    valid_bodies.append(json.dumps({"data": [[], "x", record], "status": 402}))
    for body in valid_bodies:
        yield from (body[:length] for length in range(len(body) + 1))
        for _ in range(1500):
            mutated = body
            for _ in range(rng.randint(1, 2)):
                pos = rng.randrange(len(mutated) + 1)
                mutated = (
                    mutated[:pos]
                    + rng.choice(JSON_FRAGMENTS)
                    + mutated[pos + rng.choice([0, 0, 1, 4]) :]
                )
            yield mutated


def parse_reference_response(body):
    try:
        document = json.loads(body)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return "unreadable", []
    if document.get("status") == 402:
        return "quota", []
    data = document.get("data")
    return ("ok", data) if data and isinstance(data, list) else ("empty", [])


def test_malformed_responses_match_reference_parser(spark):
    rows = [
        {"response_id": n, "run_id": n, "body": body}
        for n, body in enumerate(make_malformed_bodies())
    ]
    expected_outcomes, expected_revenue = [], []
    for row in rows:
        outcome, data = parse_reference_response(row["body"])
        expected_outcomes.append(
            {
                "response_id": row["response_id"],
                "outcome": outcome,
                "n_months": len(data),
            }
        )
        for pos, item in enumerate(data):
            if isinstance(item, dict) and item.get("stock_id") is not None:
                year, month, revenue = (
                    number(str(item.get(f"revenue{suffix}")))
                    for suffix in ("_year", "_month", "")
                )
                if (
                    year in range(1, 10000)
                    and month in range(1, 13)
                    and revenue is not None
                ):
                    expected_revenue.append(
                        {
                            "response_id": row["response_id"],
                            "pos": pos,
                            "revenue": revenue,
                        }
                    )
    raw_api = table(spark, "raw_api", rows)
    assert_same_rows(
        compute_api_coverage(raw_api).select(*expected_outcomes[0]), expected_outcomes
    )
    assert_same_rows(
        extract_api_revenue(raw_api).select(*expected_revenue[0]), expected_revenue
    )


@pytest.mark.parametrize(
    "escape",
    [
        '@],"x":[1',
        '1],"values":[@',
        '@],"closed":true} junk',
        '@,"x":1',
        '@,"closed":true} junk',
        "@,@",
    ],
)
def test_json_injection_cannot_escape_wrapper_document(spark, escape):
    malformed = {"run_id": 1, "body": escape.replace("@", '{"status":402}')}
    raw_api = table(
        spark,
        "raw_api",
        with_sequential_ids(
            "response_id",
            [malformed, answer(1, make_api_record("1001", "2026-03", 12))],
        ),
    )
    assert column(compute_api_coverage(raw_api), "outcome", "response_id") == [
        "unreadable",
        "ok",
    ]
    assert column(extract_api_revenue(raw_api), "revenue") == [12]
    files = [
        {"file_id": 1, "body": escape.replace("@", '{"companies":[{"code":"1001"}]}')}
    ]
    assert not get_submitted_companies(table(spark, "watchlist_files", files)).collect()
