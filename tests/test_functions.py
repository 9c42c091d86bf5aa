"""Tests for column expressions. All text and the deliberately malformed JSON are synthetic."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, parse_json

from chatterlens.functions import clock, moments, payloads, text
from chatterlens.functions.columns import sql_string
from chatterlens.operators.tokens import tokenize
from chatterlens.schemas import POST_FIELDS, select_fields
from tests.support import collect_tuples, stopwords, texts


def evaluate(spark, function, *values):
    return [
        row[0] for row in collect_tuples(texts(spark, *values).select(function("text")))
    ]


def assert_outputs(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, *cases))) == cases


def test_tokenize(spark):
    cases = {
        None: [],
        "": [],
        "RT @Bob: Target's gift-card &amp; MORE!": ["@bob:", "gift", "card", "more"],
        "see https://l.example/Ab1,": ["see", "https://l.example/ab1,"],
        "(http://x.example)": ["http", "x", "example"],
        "Café don’t #Deals": ["caf", "dont", "deals"],
        "O'Shea can't, it's": ["ohea", "cant"],
        ".@bob @Target httpd me@x.com": ["bob", "@target", "httpd", "x", "com"],
        "$19.99 50% off_now": ["19", "99", "50", "now"],
        "Target’s &lt;3 &gt;": ["targets", "lt", "3"],
    }
    tokenized = tokenize(texts(spark, *cases), stopwords(spark, "it, me, off"))
    assert dict(collect_tuples(tokenized.select("text", "tokens"))) == cases


TEXT_FRAGMENTS = ["'s", "http", "@a", *"aBs'@é\u212a\x1c\x85 \t\n\x0b\f\r-._\\"]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=30
    )
)
def test_tokenize_matches_reference_on_random_text(spark, values):
    stopword_set = {"a", "http", "@a"}
    punctuation = re.escape(string.punctuation)

    def reference_tokenize(value):
        normalized = re.sub("'s?", "", "".join(filter(str.isascii, value)).lower())
        matches = re.findall(
            rf"(?<!\S)((?:http|@)\S*)|([^\s{punctuation}]+)", normalized, re.ASCII
        )
        return [
            link_or_mention or word
            for link_or_mention, word in matches
            if word not in stopword_set
        ]

    tokenized = tokenize(
        texts(spark, *values), stopwords(spark, ",".join(stopword_set))
    )
    assert [row.tokens for row in tokenized.collect()] == [
        reference_tokenize(value) for value in values
    ]


def test_fold_text_strips_non_ascii_before_lowercasing(spark):
    assert_outputs(
        spark, text.fold_text, {"KÉA İB": "a b", "Plain": "plain", None: None}
    )


def test_clean_text_preserves_whitespace_and_is_idempotent(spark):
    cases = {" It's  A-OK\t@x! ''ss": " it  a ok\t x  s", None: None}
    assert_outputs(spark, text.clean_text, cases)
    assert_outputs(
        spark, lambda column: text.clean_text(text.clean_text(column)), cases
    )


def test_splitting(spark):
    assert_outputs(spark, text.split_words, {" a-b\x0bc d  ": ["a-b", "c d"], "": []})
    assert_outputs(spark, text.split_punctuation, {"a-b_c  !d": ["a", "b", "c", "d"]})
    assert_outputs(
        spark, text.is_link_or_mention, {"httpd": True, "@a": True, ".@a": False}
    )


def test_extracts_hashtags_handles_and_client_apps(spark):
    assert_outputs(spark, text.hashtags, {"#A x#b#c ## #a #é_1": ["a", "b", "c", "_1"]})
    assert_outputs(
        spark,
        text.mentioned_handles,
        {"@Al: me@x.example @a@b .@c @al": ["al", "a", "c"]},
    )
    apps = {
        "<a href='x'>My App</a>": "My App",
        "a>b": "a>b",
        "<a></a>": "unknown",
        None: "unknown",
    }
    assert_outputs(spark, text.client_app, apps)


def test_sql_string_round_trips_special_characters(spark):
    value = "'\\' ${spark.master} \n é \x00"
    assert spark.sql(f"SELECT {sql_string(value)}").first()[0] == value


def test_epoch_millis_accepts_only_1_to_13_digits(spark):
    invalid = dict.fromkeys(
        [None, "", "x", "-1", "+1", " 1", "1\n", "1.0", "١", "1" * 14]
    )
    assert_outputs(
        spark, clock.epoch_millis, {"007": 7, "9" * 13: 10**13 - 1, **invalid}
    )


@pytest.mark.parametrize(
    ("millis", "shifted", "minute"),
    [
        (1_704_067_259_999, 1_704_042_059_000, 1020),
        (1_719_792_000_000, 1_719_766_800_000, 1020),
        (25_200_000, 0, 0),
        (25_199_999, -1000, 1439),
    ],
)
def test_dashboard_time_zone_ignores_daylight_saving(spark, millis, shifted, minute):
    instant = clock.shift_zone(clock.event_time(lit(millis)))
    result = spark.range(1).select(instant, clock.minute_of_day(instant))
    assert collect_tuples(result) == [(shifted, minute)]


def test_parse_post_requires_single_complete_json_object(spark):
    fields = select_fields(POST_FIELDS, ["id_str", "user.verified"])
    invalid = [
        None,
        "",
        " ",
        "5",
        "null",
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    ]
    invalid += [
        '{"id_str":"1"',
        '{"id_str":"1",}',
        '{"id_str":"1","user":{"verified":tru}}',
    ]
    invalid += [
        '{"id_str":"1"},{"x":1}]',
        '{"id_str":"1"},null]',
        '{"id_str":"1"},{"_seal":0}]',
    ]
    cases = {
        " {} \n": {"id_str": None, "user": None},
        '{"id_str":12,"user":{"verified":3},"x":[]}': {
            "id_str": "12",
            "user": {"verified": None},
        },
        **dict.fromkeys(invalid),
    }
    assert_outputs(spark, lambda column: payloads.parse_post(column, fields), cases)


def test_stream_schema_keeps_flags_and_objects_as_json_text(spark):
    value = '{"id":18446744073709551617,"truncated":false,"favorite_count":12,"geo":{"a": [1]}}'
    [post] = evaluate(spark, payloads.parse_post, value)
    assert post["id"] == 2**64 + 1
    assert (post["truncated"], post["favorite_count"], post["geo"]) == (
        "false",
        "12",
        '{"a":[1]}',
    )


def test_integer_digits(spark):
    cases = {"12": "12", "-3": "-3", "9" * 38: "9" * 38}
    cases |= dict.fromkeys(['"12"', "1.0", "1.5", "1e3", "9" * 39, "null", "true"])
    assert_outputs(
        spark, lambda column: payloads.integer_digits(parse_json(column)), cases
    )


def test_iso_instants(spark):
    cases = {"1970-01-01T00:01Z": 60_000, "1970-01-01T05:30:00.250+05:30": 250}
    cases |= dict.fromkeys(
        ["1970-01-01", "1970-01-01T00:00:00", "1970-02-30T00:00:00Z", "60"]
    )
    assert_outputs(spark, payloads.iso_instant, cases)


def test_count_message_round_trips(spark):
    window = spark.range(1).selectExpr(
        "timestamp_seconds(1704042000) AS window_start",
        "timestamp_seconds(1704042060) AS window_end",
        "1L AS count",
    )
    encoded = window.select(payloads.encode_count().alias("value"))
    assert encoded.first().value == (
        '{"start":"2023-12-31T17:00:00.000Z","end":"2023-12-31T17:01:00.000Z","count":1}'
    )
    decoded = encoded.select(payloads.decode_count("value").alias("point")).select(
        "point.*"
    )
    assert collect_tuples(decoded) == collect_tuples(window)


def test_variance_sort_key_matches_exact_order_at_any_count(spark):
    rng = random.Random(1)
    histograms = [
        [rng.randrange(1, 10**digits) for _ in range(4)] for digits in range(1, 12)
    ]
    histograms += [
        [n * scale for n in (3, 1, 0, 2)] for scale in (1, 7, 500, 10**6 + 3, 10**11)
    ]
    # These variances all round to 0.25 in double precision.
    histograms += [[10**11, 10**11 + delta, 0, 0] for delta in range(4)]
    power_sums = [
        tuple(
            sum(n * gap**power for gap, n in enumerate(counts, 1)) for power in range(3)
        )
        for counts in histograms
    ]
    df = spark.createDataFrame(power_sums, "n bigint, s bigint, q bigint").select(
        moments.variance_sort_key("n", "s", "q"), moments.population_sd("n", "s", "q")
    )
    keys, stddevs = zip(*df.collect())
    exact_variances = [Fraction(n * q - s * s, n * n) for n, s, q in power_sums]
    assert [sorted(keys).index(key) for key in keys] == [
        sorted(exact_variances).index(v) for v in exact_variances
    ]
    assert stddevs == pytest.approx(
        [float(variance) ** 0.5 for variance in exact_variances]
    )
