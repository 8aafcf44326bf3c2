"""Edge cases of the per-row functions, each on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dnstally.config import DomainRules
from dnstally.functions.domains import clean_domain, normalize_domain, with_domain_analysis
from dnstally.functions.keys import composite_key, salted_row_key
from dnstally.functions.network import answer_entries, first_answer_ip, ipv4_number
from dnstally.functions.text import full_match, split_fields
from dnstally.functions.times import day_text, five_minute_slot, hour_text, query_instant


def _map(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_split_fields_drops_trailing_empty_fields(spark):
    values = ["a|b|c|d", "a|b|c|", "a|b|c||x", "|b|c|d", "a|b|c|d||", "", "|", "||", None]
    got = _map(spark, values, split_fields, "string")
    assert [None if g is None else len(g) for g in got] == [4, 3, 5, 4, 4, 1, 0, 0, None]
    assert got[2] == ["a", "b", "c", "", "x"]
    assert got[5] == [""]


def test_split_fields_with_a_tab_and_a_real_pattern(spark):
    assert _map(spark, ["a\tb\t\t"], lambda c: split_fields(c, r"\t")) == [["a", "b"]]
    assert _map(spark, ["a, b,c,, "], lambda c: split_fields(c, r",\s*")) == [["a", "b", "c"]]


def test_full_match_needs_the_whole_field(spark):
    values = ["12", "a12", "12\n", "x", "1x", None]
    assert _map(spark, values, lambda c: full_match(c, "[0-9]+|x")) == [True, False, False, True, False, False]


@pytest.mark.parametrize(
    "text,number",
    [
        ("0.0.0.0", 0),
        ("10.0.0.1", 167772161),
        ("255.255.255.255", 4294967295),
        ("", -1),
        ("10.1", 167837696),
        ("1.2.3.4.5", 16909060),
        ("256.1.1.257", 65793),
        ("1.x.3.4", 16777988),
        ("1. 2.3.4", 16777988),
        ("1..3.4", 16777988),
        ("+1.2.3.4", 16909060),
        ("-1.0.0.0", -16777216),
        ("99999999999.0.0.1", 1),
        ("::1", 0),
        ("010.001.002.003", 167838211),
    ],
)
def test_ipv4_number(spark, text, number):
    assert _map(spark, [text], ipv4_number) == [number]


def test_normalize_and_validate_domains(spark):
    cases = {
        " WWW.Example.COM. ": "www.example.com",
        "\texample.com": "example.com",
        "example.com?": "example.com",
        "example.com..": None,
        "example.com.?": None,
        "a..com": "a..com",
        "4.3.2.1.in-addr.arpa": "4.3.2.1.in-addr.arpa",
        "_dmarc.example.com": None,
        "-a.com": None,
        "localhost": None,
        "a.museum": None,
        "1.2.3.4": None,
        "": None,
        "a" * 252 + ".com": "a" * 252 + ".com",
        "a" * 253 + ".com": None,
        "xn--80ak6aa92e.com": "xn--80ak6aa92e.com",
        "пример.рф": None,
    }
    assert _map(spark, list(cases), clean_domain) == list(cases.values())
    assert _map(spark, ["example.com..", "example.com.?", " . ", " x.com"], normalize_domain) == [
        "example.com.",
        "example.com.",
        None,
        " x.com",
    ]


@pytest.mark.parametrize(
    "answers,first",
    [
        ("1.1.1.1", "1.1.1.1"),
        ("1.1.1.1;2.2.2.2", "1.1.1.1"),
        (" 1.1.1.1", " 1.1.1.1"),
        (" 1.1.1.1;2.2.2.2", "1.1.1.1"),
        ("1.1.1.1 ;2.2.2.2", "1.1.1.1 "),
        (";2.2.2.2", ""),
        (";", "-1"),
        (" ;; ", "-1"),
        ("", "-1"),
        ("nxdomain", "nxdomain"),
    ],
)
def test_first_answer_ip(spark, answers, first):
    assert _map(spark, [answers], first_answer_ip) == [first]


def test_answer_entries(spark):
    assert _map(spark, [" 1.1.1.1; ;2.2.2.2;", ""], answer_entries) == [["1.1.1.1", "2.2.2.2"], []]


@pytest.mark.parametrize(
    "time_text,slot",
    [
        ("20240101120000", "01"),
        ("20240101120459", "01"),
        ("20240101120500", "02"),
        ("20240101125959", "12"),
        ("202401011230", "07"),
        ("20241399253000", "07"),
        ("20240101126000", None),
        ("2024010112xx00", None),
        ("2024010112", None),
        ("2024010112+500", None),
    ],
)
def test_five_minute_slot(spark, time_text, slot):
    assert _map(spark, [time_text], five_minute_slot) == [slot]


def test_hour_and_day_are_cut_not_parsed(spark):
    assert _map(spark, ["20241399253000", "2024010", "202401011"], hour_text) == ["2024139925", None, None]
    assert _map(spark, ["20241399253000", "2024010", "202401011"], day_text) == ["20241399", None, "20240101"]


def test_query_instant_only_for_real_times(spark):
    got = _map(spark, ["20260302120000", "20260230120000", "20260302250000", "20260302120060", "2026"], query_instant)
    assert got[0] is not None and got[1:] == [None, None, None, None]


DOMAIN_CASES = [
    ("example.com", "example.com", 1, False),
    ("www.example.com", "example.com", 2, False),
    ("a.b.example.com", "example.com", 3, False),
    ("news.example.com.cn", "example.com.cn", 2, False),
    ("www.example.co.uk", "example.co.uk", 2, False),
    ("www.gov.cn", "www.gov.cn", 1, False),
    ("me.com", "me.com", 1, False),
    ("www.tv.example.com", "example.com", 3, False),
    ("www.example.com.foo.net", "foo.net", 4, False),
    ("a.com.b.com", "b.com", 3, False),
    ("a.com.b.com.cn", "b.com.cn", 3, False),
    ("a.com.other.ru", "a.com.other.ru", 1, False),
    ("example.ru", None, None, None),
    ("d1.cloudfront.net", "cloudfront.net", 2, True),
    ("www.example.com.edgekey.net", "example.com", 2, True),
    ("www.example.com.cn.lxdns.com", "example.com.cn", 2, True),
    ("example.com.edgekey.net", "example.com", 1, True),
    ("www.comet.com.edgekey.net", "comet.com", 2, True),
    ("a.com.cn.net", "com.cn.net", 2, False),
    ("www.xedgekey.net", "xedgekey.net", 2, False),
    ("com", None, None, None),
]


def test_domain_analysis(spark):
    df = spark.createDataFrame([(d,) for d, *_ in DOMAIN_CASES], "domain string")
    got = {r["domain"]: (r["main_domain"], r["domain_level"], r["is_cdn"]) for r in with_domain_analysis(df).collect()}
    for domain, main, level, cdn in DOMAIN_CASES:
        assert got[domain] == (main, level, cdn), domain


def test_domain_analysis_lists_are_parameters(spark):
    rules = DomainRules(suffixes=("uk", "co"), cdn_domains=("shop.co",))
    df = spark.createDataFrame([("www.shop.co.uk",), ("a.b.cdn.example.co.uk",)], "domain string")
    got = {r["domain"]: (r["main_domain"], r["domain_level"], r["is_cdn"]) for r in with_domain_analysis(
        df, "domain", rules.suffixes, rules.cdn_domains).collect()}
    # The CDN domain must lie within the labels from the one before the first suffix on.
    assert got["www.shop.co.uk"] == ("shop.co.uk", 2, True)
    assert got["a.b.cdn.example.co.uk"] == ("example.co.uk", 4, False)


def test_row_keys(spark):
    df = spark.createDataFrame([("01", "2024010112", "www.example.com", "192.0.2.1", "home", "750000", None)],
                               "s string, h string, d string, t string, u string, p string, n string")
    key = composite_key(*[F.col(c) for c in ("s", "h", "d")], F.lit("NULL"), F.lit("3"),
                        *[F.col(c) for c in ("t", "u", "p")])
    row = df.select(salted_row_key(key).alias("k"), composite_key(F.col("s"), F.col("n"), F.col("p")).alias("e")).first()
    assert row["k"] == "f2e9d386|01|2024010112|www.example.com|NULL|3|192.0.2.1|home|750000"
    assert row["e"] == "01||750000"
