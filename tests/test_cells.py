"""Tests for cell-level parsing. The malformed inputs are synthetic."""

import ast
import csv
import io
import random
from datetime import date

from pyspark.sql import functions as F

from seatledger.functions import answers, cells, csv_text
from seatledger.functions.breakdowns import parse_breakdown_measures
from seatledger.functions.numeric import round_half_away_from_zero
from tests.builders import evaluate

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def assert_evaluates_to(spark, function, expected: dict) -> None:
    assert evaluate(spark, function, expected) == expected


def entries(spark, texts) -> dict:
    parsed = evaluate(
        spark, lambda cell: parse_breakdown_measures(cell, F.lit("m")), texts
    )
    return {
        text: sorted((metric.removeprefix("m:"), value) for metric, value in measures)
        for text, measures in parsed.items()
    }


def test_only_blank_cells_and_exact_null_tokens_are_missing(spark):
    missing = [None, "", " \t", NO_BREAK_SPACE, "NA", "N/A", "NULL", "NaN"]
    preserved = ["None", "null", " NA", "NA\n", " x "]
    assert_evaluates_to(
        spark,
        cells.present,
        dict.fromkeys(missing) | {text: text for text in preserved},
    )


def test_identity_is_trimmed_and_lowercased(spark):
    blank_cases = dict.fromkeys([None, "  ", "N/A", "nan", " None "], "")
    valid_cases = {
        f"\t{NO_BREAK_SPACE}ÉVA@Example.COM ": "éva@example.com",
        "nancy": "nancy",
        "na": "na",
    }
    assert_evaluates_to(spark, cells.identity, blank_cases | valid_cases)


def test_number_parses_only_plain_finite_decimals(spark):
    valid = {
        "12": 12,
        " -2.5\t": -2.5,
        "+.5": 0.5,
        "7.": 7,
        "1e3": 1000,
        "25E-2": 0.25,
        "007": 7,
    }
    invalid = [None, "", "1,204", "$90", "3d", "1f", "0x10", "-", ".", "1 2"]
    invalid += ["NaN", "Infinity", "1e999"]
    assert_evaluates_to(spark, cells.number, valid | dict.fromkeys(invalid))


def test_flag_parses_boolean_strings_as_numbers(spark):
    assert_evaluates_to(
        spark,
        cells.flag,
        {" TRUE ": 1, "False": 0, "0": 0, "2": 2, "no": None, None: None},
    )


def test_supported_date_formats_parse_without_timezone_conversion(spark):
    date_strings = [
        "2026-03-04",
        f"{NO_BREAK_SPACE}2026-03-04 ",
        "3/4/2026",
        "03/04/26",
        "2026/3/4",
        "20260304",
        "Mar 4, 2026",
        "4 MAR 2026",
        "2026-03-04T23:30:00-05:00",
        "2026-03-04T00:10:00.250Z",
        "2026-03-04 08:15:00 UTC",
        "3/4/2026 2:05 PM",
        "20260304T101500",
        "Mar 4, 2026 14:05",
        "3/4/2026 3 PM",
        "3/4/2026 3:00 p.m.",
        "3/4/2026 3:00\N{NARROW NO-BREAK SPACE}PM",
        "2026-03-04T10",
        "2026-03-04 10:00:00 +0000 UTC",
        "2026-03-04 10:00:00 (UTC)",
        "2026-03-04T10:00:00+02:00[Europe/Paris]",
    ]
    edge_cases = {
        "2026-03": date(2026, 3, 1),
        "25/4/2026": date(2026, 4, 25),
        "1/2/99": date(2099, 1, 2),
        "2/29/2024": date(2024, 2, 29),
    }
    assert_evaluates_to(
        spark, cells.day, dict.fromkeys(date_strings, date(2026, 3, 4)) | edge_cases
    )


def test_invalid_and_unrecognized_dates_are_null(spark):
    invalid = [
        "2026-02-30",
        "2/29/2026",
        "13/13/2026",
        "20261301",
        "2026-13",
        "31 Apr 2026",
    ]
    unrecognized = [
        None,
        "",
        "2026",
        "Total",
        "2026-03-04 soon",
        "Foo 4, 2026",
        "25/4/26",
    ]
    year_zero = ["0000-01-01", "1/1/0000", "00000101"]
    assert_evaluates_to(
        spark, cells.day, dict.fromkeys(invalid + unrecognized + year_zero)
    )


def test_iso_day_parses_first_ten_characters(spark):
    expected = {
        "2026-05-09T23:00:00-08:00": date(2026, 5, 9),
        "2026-5-9": None,
        "2026-02-30": None,
    }
    assert_evaluates_to(spark, cells.iso_day, expected)


def test_rounds_half_away_from_zero_in_double_precision(spark):
    expected = {"1.005": 1.0, "0.125": 0.13, "-0.125": -0.13, "2.675": 2.68}
    assert_evaluates_to(
        spark, lambda cell: round_half_away_from_zero(cell.cast("double"), 2), expected
    )


def test_fields_round_trip_through_standard_csv_writer(spark):
    rng, expected = random.Random(1), {}
    for _ in range(300):
        record = [
            "".join(rng.choices('ab ,"\n\\é', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        expected[buffer.getvalue().removesuffix(rng.choice(["\n", "\r\n"]))] = record
    assert_evaluates_to(spark, csv_text.split_record, expected)


def test_split_record_handles_unbalanced_quotes_and_long_fields(spark):
    long_text = 'say "hi", ' * 50_000
    expected = {
        'a,5" disk,b': ["a", '5" disk', "b"],
        'a,"cut off, here': ["a", "cut off, here"],
        '"' + long_text.replace('"', '""') + '",x': [long_text, "x"],
    }
    assert_evaluates_to(spark, csv_text.split_record, expected)


def test_header_names_are_normalized(spark):
    expected = {
        "Hourly Rate ($)": "hourly_rate",
        " E-mail ": "e_mail",
        "__a__b": "a_b",
        "?": "",
    }
    assert_evaluates_to(spark, csv_text.normalized_name, expected)


def test_breakdown_drops_only_invalid_entries(spark):
    expected = {
        """{'Recall': 7, "Editor's Desk": 2.5,}""": [
            ("Editor's Desk", 2.5),
            ("Recall", 7),
        ],
        "{'a': None, 'b': '3', 'c': 0, 'd': -1, 'e': False, 'f': True}": [("f", 1)],
        "{'a': {'inner': 5}, 'b': [1, (2, '}')], 'c': 1e1}": [("c", 10)],
        "{'a': 1, 'b': 2, 'a': 0, 'b': 3}": [("b", 3)],
        "{'x: True, None}': 1, 4: 2, '': 3}": [
            ("", 3),
            ("4", 2),
            ("x: True, None}", 1),
        ],
        r"{'C:\work': 1}": [(r"C:\work", 1)],
    }
    assert entries(spark, expected) == expected


def test_breakdown_handles_deeply_nested_values(spark):
    def build_nested_cell(open_count: int, close_count: int) -> str:
        return (
            "{'a': 5, 'b': " + "[" * open_count + "1" + "]" * close_count + ", 'c': 2}"
        )

    expected = {
        build_nested_cell(depth, depth): [("a", 5), ("c", 2)] for depth in (9, 50, 5000)
    }
    expected |= {build_nested_cell(50, 49): [], build_nested_cell(49, 50): []}
    assert entries(spark, expected) == expected


def test_malformed_breakdown_has_no_entries(spark):
    malformed = [None, "", "{}", "{,}", "{'a': 1", "{'a': 1} x", "{'a': 1 'b': 2}"]
    malformed += ["[1]", "{'a', 'b'}"]
    assert entries(spark, malformed) == {text: [] for text in malformed}


def test_breakdowns_match_literal_eval_on_random_and_large_dicts(spark):
    rng = random.Random(2)
    values = [3, 0.5, 0, -2, True, False, None, "4", [1, {"x": 2}], 1e-7]
    alphabet = f"aB'\"\\:,{{}} é\n{NO_BREAK_SPACE}"
    texts = [repr({f"key {number}": number for number in range(20_000)})]
    for _ in range(200):
        keys = ("".join(rng.choices(alphabet, k=3)) for _ in range(rng.randrange(5)))
        texts.append(repr({key: rng.choice(values) for key in keys}))

    def parse_positive_entries(text):
        items = ast.literal_eval(text).items()
        return sorted((k, v) for k, v in items if isinstance(v, int | float) and v > 0)

    assert entries(spark, texts) == {
        text: parse_positive_entries(text) for text in texts
    }


def test_time_bands_are_normalized_before_lookup(spark):
    assert_evaluates_to(
        spark,
        answers.time_band,
        {" 1 - 3  Hrs. ": "1-3 hrs", "3 – 8 hours": "3-8 hours"},
    )
    minutes = {"1 - 3 hrs": 120, "30–60 min": 45, "8+ hrs": 600, "None": 0}
    minutes |= dict.fromkeys(["lots", None])
    assert_evaluates_to(
        spark, lambda cell: answers.band_midpoint(answers.time_band(cell)), minutes
    )


def test_tool_lists_keep_known_tools_in_order_of_first_mention(spark):
    expected = {
        "ChatGPT; GitHub Copilot": "chatgpt,copilot",
        "pWin.ai, Rovo": "pwin,rovo",
        "Rovo;;my scripts, chatgpt enterprise ,ROVO;ChatGPT": "rovo,chatgpt",
        "abacus": "",
        None: "",
    }
    assert_evaluates_to(spark, answers.tool_list, expected)
