from datetime import UTC, date, datetime

import pytest

from tests.rows import make_df, values
from tickerloom.functions import codes, dates, documents, numbers, technical
from tickerloom.sources.prices import parse_history_bars
from tickerloom.sources.tables import RAW_PRICES


def evaluate_formula(formula: str, data_type: str, inputs: list) -> list:
    """Evaluate a SQL expression over column ``x`` and return the results in input order."""
    return [
        result
        for _, result in values(
            make_df(f"n int, x {data_type}", *enumerate(inputs)), "n", formula
        )
    ]


def parsed(formula: str, bodies: list) -> list:
    df = documents.with_parsed_json(
        make_df("n int, body string", *enumerate(bodies)), "body"
    )
    return [result for _, result in values(df, "n", formula)]


def test_is_stock_matches_only_stock_types():
    types = ["Common Stock", "PREFERRED STOCK", "ETF", None]
    assert evaluate_formula(codes.is_stock("x"), "string", types) == [
        True,
        True,
        False,
        None,
    ]


def test_strip_suffix_removes_only_first_default_exchange_suffix():
    cases = {
        "AAAA.JK": "AAAA",
        "A.JK.JK": "A.JK",
        ".JK": ".JK",
        "A.jk": "A.jk",
        "AxJK": "AxJK",
        "A\n.JK\t": "A\n\t",
    }
    assert evaluate_formula(codes.strip_suffix("x"), "string", list(cases)) == list(
        cases.values()
    )


def test_codes_split_into_symbol_and_exchange():
    code = codes.trim_to_null("x")
    formula = f"{codes.extract_symbol(code)} || '|' || {codes.extract_exchange(code)}"
    cases = {
        " AAAA.US\t": "AAAA|US",
        "BBBB": "BBBB|JK",
        "C.": "C|JK",
        ".XQ": ".XQ|XQ",
        "D.A.B": "D|A",
        " \t": None,
    }
    assert evaluate_formula(formula, "string", list(cases)) == list(cases.values())


def test_market_date_rolls_over_at_midnight_in_market_time_zone():
    timestamps = [
        datetime(2024, 3, 10, 16, 59, 59, 999999, UTC),
        datetime(2024, 3, 10, 17, tzinfo=UTC),
        None,
    ]
    assert evaluate_formula(dates.market_date("x"), "timestamp", timestamps) == [
        date(2024, 3, 10),
        date(2024, 3, 11),
        None,
    ]


def test_week_start_maps_sunday_to_previous_monday():
    assert evaluate_formula(dates.week_start("x"), "date", [date(2024, 1, 7)]) == [
        date(2024, 1, 1)
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        dates.timestamp_literal(datetime(2024, 1, 1))


def test_clamp_treats_null_as_zero():
    assert evaluate_formula(
        numbers.clamp_to_unit("x"), "double", [-1, 0.25, 7, None]
    ) == [0, 0.25, 1, 0]


def test_format_two_decimals_rounds_half_away_from_zero():
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.674999999: "2.68",
        -0.001: "0.00",
        12345678.0: "12345678.00",
        None: "0.00",
    }
    assert evaluate_formula(
        numbers.format_two_decimals("x"), "double", list(cases)
    ) == list(cases.values())


def test_format_plain_decimal_omits_exponent_and_trailing_zeros():
    cases = {
        1250.0: "1250",
        97.5: "97.5",
        1e21: "1" + "0" * 21,
        1.5e-7: "0.00000015",
        -0.0: "0",
        None: "null",
    }
    assert evaluate_formula(
        numbers.format_plain_decimal("x"), "double", list(cases)
    ) == list(cases.values())


def test_pct_day_rounds_half_away_from_zero_and_handles_zero_open():
    df = make_df(
        "n int, open double, close double",
        (0, 80, 80.1),
        (1, 800, 799),
        (2, 0, 5),
        (3, None, 5),
    )
    assert values(df, "n", technical.pct_day()) == [
        (0, 0.13),
        (1, -0.13),
        (2, None),
        (3, None),
    ]


def test_correlation_with_constant_column_is_zero_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "0.5833333333333334D AS x", "sin(id) AS y"
    )
    assert values(df, numbers.correlation("x", "y", 5)) == [0.0]


def test_json_parsing_validates_entire_body():
    # The malformed bodies are synthetic test data.
    cases = {
        " \n[1] ": "array",
        '{"a": 1, "a": 2}': "object",
        "null": "scalar",
        '"[1]"': "scalar",
        None: "missing",
        " \t": "missing",
        '[{"a": 1}': "malformed",
        "[1] trailing": "malformed",
        "[1]]": "malformed",
        "[1],[2]": "malformed",
        '[1],"tickerloom: end of text"': "malformed",
        "['a']": "malformed",
        "[NaN]": "malformed",
        "<html>": "malformed",
    }
    assert parsed("shape", list(cases)) == list(cases.values())


def test_json_number_accepts_only_numbers_and_plain_decimal_strings():
    valid = {
        "12": 12,
        "-0.5": -0.5,
        "1e22": 1e22,
        "2E-7": 2e-7,
        '"-12.5"': -12.5,
        '"007"': 7,
    }
    invalid = [
        '"NA"',
        '"NaN"',
        '"1,25"',
        '"1e3"',
        '" 1"',
        '"1\\n"',
        '""',
        "true",
        "null",
        "[1]",
        "1e999",
    ]
    bodies = [f'{{"v": {text}}}' for text in (*valid, *invalid)]
    assert parsed(documents.json_number("doc", "v"), bodies) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_json_dates_must_be_valid_and_fall_back_only_when_empty():
    cases = {
        '{"date": "2024-02-29"}': date(2024, 2, 29),
        '{"date": "", "Date": "2024-01-02"}': date(2024, 1, 2),
        '{"date": "2023-02-29", "Date": "2024-01-02"}': None,
        '{"date": "2024-1-2"}': None,
        '{"date": "2024-01-02 10:00"}': None,
        '{"date": 20240102}': None,
    }
    bars = parse_history_bars(
        make_df(RAW_PRICES, (1, "daily", "A", None, None, f"[{', '.join(cases)}]"))
    )
    assert [bar_date for _, bar_date in values(bars, "seq", "date")] == list(
        cases.values()
    )
