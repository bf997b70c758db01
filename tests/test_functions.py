from __future__ import annotations

import math
import unicodedata
from datetime import datetime, timedelta
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderlake.functions import geo, temporal, text
from orderlake.functions.measures import correlation
from tests.shops import values


def apply_to_rows(spark, column_fn, ddl: str, rows: list) -> list:
    """Evaluate ``column_fn`` on each row's columns in Spark tasks and return the results in input order."""
    indexed_rows = [
        (i, *row) if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    df = values(spark, f"place int, {ddl}", indexed_rows).repartition(2)
    return [
        result
        for _, result in sorted(
            df.select("place", column_fn(*map(col, df.columns[1:]))).collect()
        )
    ]


def assert_maps(spark, column_fn, ddl: str, expected: dict) -> None:
    assert (
        dict(
            zip(
                expected,
                apply_to_rows(spark, column_fn, ddl, list(expected)),
                strict=True,
            )
        )
        == expected
    )


def ascii_of(name: str) -> str:
    return "".join(
        char for char in unicodedata.normalize("NFKD", name) if char.isascii()
    )


def cleaned_word_by_word(name: str) -> str:
    normalized = "".join(
        " " if char in "/,-" or char.isspace() else char
        for char in ascii_of(name.lower())
    )
    words = normalized.split()
    min_words = 0 if normalized.startswith(" ") else 1
    while not normalized.endswith(" ") and len(words) > min_words:
        if not (len(words[-1]) == 2 and words[-1].isalpha() and words[-1].islower()):
            break
        words.pop()
    return " ".join(words)


def test_clean_name_lowercases_and_strips_accents_and_state_codes(spark):
    expected = {
        "São Tuva - SP": "sao tuva",
        "São Tuva da Fé - SP": "sao tuva",
        "Sa\u0303o\u00a0Tuva/sp": "sao tuva",
        "Santo  André, sp ": "santo andre sp",
        "São Sé": "sao",
        "sp": "sp",
        " sp": "",
        "ﬁgueira": "figueira",
        "beleza_saude": "beleza_saude",
        "": "",
        None: None,
    }
    assert_maps(spark, text.clean_name, "name string", expected)


def test_to_ascii_matches_nfkd_folding_for_all_assigned_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    assigned = [
        char for char in characters if unicodedata.category(char) not in ("Cn", "Co")
    ]
    chunks = [
        "".join(assigned[start : start + 50]) for start in range(0, len(assigned), 50)
    ]
    assert apply_to_rows(spark, text.to_ascii, "chunk string", chunks) == list(
        map(ascii_of, chunks)
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("abSPãÉçİ\u0301ﬁ½™ \t\n\u00a0\x1c/,-'_1🙂", max_size=12),
        min_size=150,
        max_size=150,
    )
)
def test_clean_name_matches_reference_implementation(spark, names):
    assert apply_to_rows(spark, text.clean_name, "name string", names) == list(
        map(cleaned_word_by_word, names)
    )


def test_clean_name_handles_long_sequence_of_two_letter_words(spark):
    suffix = " ab" * 50_000
    assert_maps(
        spark,
        text.clean_name,
        "name string",
        {f"vila{suffix}": "vila", f"vila{suffix} fim": f"vila{suffix} fim"},
    )


def test_title_case_matches_str_title(spark):
    names = ["sao joao d'oeste", "a1b c.d", "TM", "4o  lote", " x", "beleza_saude", ""]
    assert_maps(
        spark,
        text.title_case,
        "name string",
        {None: None} | {name: name.title() for name in names},
    )


def test_pad_zip_pads_without_truncating(spark):
    expected = {
        "123": "00123",
        "": "00000",
        " 123": "0 123",
        "01234-567": "01234-567",
        None: None,
    }
    assert_maps(spark, text.pad_zip, "zip string", expected)


def test_clean_comment_replaces_newlines_and_null_placeholders(spark):
    unchanged = {
        message: message for message in ("NaN", "none", "nan ", "", "a\tb 🙂", None)
    }
    changed = {"a\r\nb": "a  b", "nan": None, "None": None, "nan\n": "nan "}
    assert_maps(spark, text.clean_comment, "message string", unchanged | changed)


def test_terms_ignore_case_accents_and_short_words(spark):
    expected = {"NÃO é ótimo, não2vezes": ["nao", "otimo", "nao", "vezes"], "": []}
    assert_maps(spark, text.terms, "message string", expected)


@pytest.mark.parametrize(
    "start",
    [datetime(2018, 11, 3, 23), datetime(2019, 2, 16, 23), datetime(1969, 12, 31, 23)],
)
def test_elapsed_days_round_down_and_ignore_dst(spark, start):
    hours_to_days = {-24: -1, -1: -1, 0: 0, 2: 0, 23.9999999: 0, 24: 1, 25: 1}
    expected = {
        (start, start + timedelta(hours=hours)): days
        for hours, days in hours_to_days.items()
    } | {(start, None): None}
    elapsed_days = partial(temporal.elapsed_whole, temporal.DAY)
    assert_maps(spark, elapsed_days, "start timestamp_ntz, end timestamp_ntz", expected)


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    # These synthetic timestamps are intentionally unparseable.
    invalid = [
        "",
        "n/d",
        "0000-00-00 00:00:00",
        "2020-02-30 10:15:00",
        "2020-01-01 25:00:00",
        "2020-01-01 24:00:00",
    ]
    malformed = [
        f"2020-01-01{suffix}"
        for suffix in ("", " 1:00:00", "T10:00:00", " 10:00:00\n", " 23:59:60")
    ]
    valid = {
        ts: datetime.fromisoformat(ts)
        for ts in ("2018-11-04 00:30:00", "2020-02-29 23:59:59")
    }
    assert_maps(
        spark,
        temporal.parse_time,
        "text string",
        dict.fromkeys([*invalid, *malformed, None]) | valid,
    )


def test_in_month_includes_start_and_excludes_end(spark):
    expected = {
        datetime(2020, 11, 30, 23, 59): False,
        datetime(2020, 12, 1): True,
        datetime(2021, 1, 1): False,
    }
    assert_maps(
        spark, lambda ts: temporal.in_month(ts, 202012), "time timestamp_ntz", expected
    )


def test_region_lookup_requires_exact_state_code(spark):
    unmatched = dict.fromkeys(("sp", "SP ", "XX", "", None), "Outros")
    assert_maps(
        spark,
        geo.region_of,
        "state string",
        {"SP": "Sudeste", "DF": "Centro-Oeste"} | unmatched,
    )
    assert (
        len({state for states in geo.REGION_STATES.values() for state in states}) == 27
    )


def test_great_circle_distance(spark):
    half_circumference_km = math.pi * geo.EARTH_RADIUS_KM
    expected = {
        (-23.5, -46.6, -23.5, -46.6): 0.0,
        (0.0, 0.0, 90.0, 77.0): pytest.approx(half_circumference_km / 2),
        (90.0, 77.0, 0.0, 0.0): pytest.approx(half_circumference_km / 2),
        (-23.5, -46.6, 23.5, 133.4): pytest.approx(half_circumference_km),
        (None, 0.0, 1.0, 1.0): None,
        (math.inf, 0.0, 1.0, 1.0): None,
    }
    assert_maps(
        spark, geo.great_circle_km, "a double, b double, c double, d double", expected
    )


def test_correlation_is_null_for_constant_column(spark):
    df = values(
        spark,
        "x double, y double, z double",
        [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1)],
    )
    assert tuple(df.select(correlation("x", "y"), correlation("x", "z")).first()) == (
        pytest.approx(-1),
        None,
    )
