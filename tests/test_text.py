import random
from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from strikesieve.functions import text, times
from strikesieve.functions.exact import parse_exact_numbers
from strikesieve.operators.columns import normalize_name
from strikesieve.plans.expiries import infer_timestamps
from strikesieve.plans.queries import free_form_expiry
from tests import brute_force
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows


def parse_values(spark, parser, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(df.select("value", parser("value"))))


@pytest.mark.parametrize(
    "reader, expected",
    [
        (
            text.money,
            {
                "$1,234.50": 1234.5,
                "-$5.00": -5.0,
                " 17.2 ": 17.2,
                ".5": 0.5,
                "5.": 5.0,
                "+5": 5.0,
            },
        ),
        (
            text.money,
            dict.fromkeys(
                [
                    None,
                    "",
                    "$",
                    "(5.00)",
                    "--",
                    "1e3",
                    "5d",
                    "NaN",
                    "1.2.3",
                    "5\n",
                    "\t5",
                    "٥",
                ]
            ),
        ),
        (
            text.percent,
            {"14%": 14.0, "45.9": 45.9, "%": None, ">99%": None, "$5": None},
        ),
        (
            text.whole_number,
            {" +7 ": 7, str(-(2**63)): -(2**63), str(2**63): None, "7.0": None},
        ),
        (
            text.date_text,
            dict.fromkeys(["3/4/2021", "03/04/2021", " 2021-03-04 "], date(2021, 3, 4)),
        ),
        (
            text.date_text,
            dict.fromkeys(
                [
                    "2/30/2021",
                    "2021-3-4",
                    "3/4/21",
                    "1/1/0000",
                    "3/4/2021\n",
                    "2021",
                    "",
                    None,
                ]
            ),
        ),
        (
            text.earnings_date,
            {
                "AM 4/1/2025 (4)": date(2025, 4, 1),
                "2/30/2025 2025-05-01": date(2025, 5, 1),
                "TBD": None,
            },
        ),
        (text.option_type, {"CALL": "Call", "put": "Put", "Put ": None}),
        (
            times.expiry_to_utc,
            {
                "3/9/2025": datetime(2025, 3, 9),
                "1/20/2040": datetime(2040, 1, 20),
                "soon": None,
            },
        ),
    ],
)
def test_parsers_accept_only_supported_formats(spark, reader, expected):
    assert parse_values(spark, reader, expected) == expected


@pytest.mark.parametrize("name", ["money", "percent", "date_text"])
def test_parsers_match_python_reference_on_random_input(spark, name):
    tokens = ["1", "02", "2", "29", "13", "2024", "2025", *"//--.,$% +e", "2/", "/2024"]
    rng = random.Random(1)
    values = {"".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(8000)}
    expected = {value: getattr(brute_force, name)(value) for value in values}
    assert parse_values(spark, getattr(text, name), values) == expected


def test_header_normalization_matches_in_spark_and_python(spark):
    expected = {
        "Prem/Width": "prem_width",
        " IV  Rank": "_iv__rank",
        "ÉCART": "écart",
        "a\tb": "a\tb",
    }
    assert (
        parse_values(spark, text.column_name, expected)
        == expected
        == {header: normalize_name(header) for header in expected}
    )


def test_arbitrary_precision_arithmetic_is_exact(spark):
    rng = random.Random(1)
    rows = [("", "1", "1")]
    expected = [(None, None)]
    with localcontext(prec=300):
        for _ in range(300):
            a, b = (
                Decimal(rng.randint(-(10**n_digits), 10**n_digits)).scaleb(
                    -rng.randrange(50)
                )
                for n_digits in (3, 60)
            )
            c = abs(a * b) + rng.choice([-1, 0, 1]) * Decimal("1e-110")
            rows.append((f"{a:f}", f"${b:,f}", f"{c:f}%"))
            expected.append((float(abs(a * b).compare(c)), float(a - b)))
    parsed_df, (a, b, c) = parse_exact_numbers(
        make_df(spark, "a string, b string, c string", rows),
        money=["a", "b"],
        percent=["c"],
    )
    assert_same_rows(
        parsed_df.select((abs(a * b) - c).sign(), (a - b).to_double()), expected
    )


def test_oldest_fresh_date_is_previous_day_only_at_midnight(spark):
    expected = {
        datetime(2025, 3, 10): date(2025, 3, 9),
        datetime(2025, 3, 10, 0, 0, 0, 1): date(2025, 3, 10),
        datetime(2025, 3, 9, 23, 30): date(2025, 3, 9),
    }
    assert (
        parse_values(
            spark,
            lambda col_name: times.oldest_fresh_date(F.col(col_name)),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def get_inferred_expiries(spark, rows: list[tuple]) -> dict:
    parsed_df = infer_timestamps(
        make_df(spark, "source string, expiry string", rows), "expiry", "source"
    )
    return {
        (source, expiry): (parse_status, timestamp)
        for source, expiry, parse_status, timestamp in collect_rows(parsed_df)
    }


def test_parses_expiries_in_multiple_formats(spark):
    midnight = datetime(2025, 4, 18)
    market_close = datetime(2025, 4, 18, 20)
    midnight_inputs = [
        *(
            "4/18/2025",
            "04-18-25",
            "18.04.2025",
            "2025/4/18",
            "2025-04-18",
            "20250418",
            "250418",
            "18APR25",
        ),
        *(
            "Apr 18, 2025",
            "18-Apr-2025",
            "Friday, April 18th 2025",
            "the 18th of April, 2025",
            "2025 Apr 18",
        ),
        *(
            "Apr. 18 '25",
            "April 2025",
            " 04/18/2025 (21) ",
            "1744934400",
            "1744934400000",
            "4/18/2025 12:00 AM",
        ),
        *("04182025", "18042025"),
    ]
    market_close_inputs = [
        *(
            "2025-04-18T20:00:00Z",
            "2025-04-18 16:00:00.000-04:00",
            "Apr 18, 2025 at 4:00 PM ET",
        ),
        *(
            "Fri, 18 Apr 2025 20:00:00 GMT",
            "Fri Apr 18 16:00:00 EDT 2025",
            "4/18/2025 22:00 +0200",
        ),
        *(
            "20250418T200000Z",
            "20250418T2000Z",
            "April 18, 2025 8 PM",
            "4/18/2025 1pm MST",
            "18.4.2025 21:00 CET",
        ),
        "2025-04-18 16:00 America/New_York",
    ]
    invalid_inputs = [
        "TBD",
        "",
        "weekly",
        "2/30/2025",
        "00/00/0000",
        "Apr 18",
        "4/18/2025 25:00",
        "Apr May 2025",
        "4/18/2025 or so",
        "7",
    ]
    expected = (
        dict.fromkeys(midnight_inputs, midnight)
        | dict.fromkeys(market_close_inputs, market_close)
        | dict.fromkeys(invalid_inputs)
    )
    actual = get_inferred_expiries(
        spark, [("one", raw_value) for raw_value in expected]
    )
    assert {
        raw_value: timestamp for (_, raw_value), (_, timestamp) in actual.items()
    } == expected
    assert {actual["one", raw_value][0] for raw_value in invalid_inputs} == {
        "unreadable"
    }


def test_ambiguous_expiry_uses_date_order_inferred_from_source(spark):
    rows = [("eu", "25/03/2025"), ("eu", "04/03/2025"), ("eu", "04-03-2025")]
    rows += [("us", "03/25/2025"), ("us", "04/03/2025"), ("us", None)]
    actual = get_inferred_expiries(spark, rows)
    assert actual["eu", "04/03/2025"] == ("day_first", datetime(2025, 3, 4))
    assert (
        actual["us", "04/03/2025"]
        == actual["eu", "04-03-2025"]
        == ("month_first", datetime(2025, 4, 3))
    )
    assert actual["us", None] == ("missing", None)


def test_free_form_expiry_matches_strict_parser_on_supported_formats(spark, any_dir):
    actual = {
        row[:2]: row[-1] for row in collect_rows(free_form_expiry(spark, any_dir))
    }
    strict_rows = brute_force.query_sql_rows(any_dir, "expiry_to_utc")
    only_free_form = {"2025-3-7": datetime(2025, 3, 7), "3/7/25": datetime(2025, 3, 7)}
    assert len(actual) == len(strict_rows)
    for row in strict_rows:
        assert actual[row["report"], row["src_pos"]] == (
            row["value"] or only_free_form.get(row["raw_value"])
        )
