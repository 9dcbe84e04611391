"""Tests for indexed URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import duckdb
import pytest

from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_sorted_tuples,
)
from tillguard.llm import queries, urls
from tillguard.llm.statements import URL_SITE_RULES
from tillguard.sources import scratch

PAGE_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "token": "int",
    "verdict": "int",
    "key": "int",
}


def pages(spark, rows):
    return create_df(spark, PAGE_SCHEMA, [(*row, 0, 0, 0) for row in rows]).repartition(
        3
    )


def make_site_rules(spark, rows):
    return urls.compile_site_rules(
        create_df(spark, dict.fromkeys(("host", "path", "verdict"), "string"), rows)
    )


def make_pattern_rules(spark, rows):
    return urls.compile_pattern_rules(
        create_df(spark, {"pattern": "string", "verdict": "string"}, rows)
    )


def test_applies_longest_site_rule_and_falls_back_to_patterns(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
            None,
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
            None,
        ),
        "http://notexample.com/en/casino": (
            "notexample.com",
            "/en/casino",
            "com/",
            "allow",
            None,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow", None),
        "http://example.com?/en/": ("example.com", "", None, "allow", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow", None),
        "x\n://net/es/\n": ("net", "/es/\n", "net/es/", "block", None),
        "http://É.org/x://a.net/es/": ("É.org", "/x://a.net/es/", None, "allow", None),
        "http://m.ADS-1.org/": ("m.ads-1.org", "/", None, "block", "||ads^"),
        "http://roads.org/ads/casinos": (
            "roads.org",
            "/ads/casinos",
            None,
            "allow",
            None,
        ),
        "http://a.org/cart/7/checkout": (
            "a.org",
            "/cart/7/checkout",
            None,
            "block",
            "/cart/*^checkout^",
        ),
        "Casino.com/en/": ("", "", None, "block", "^casino^"),
    }
    pattern_rules_df = make_pattern_rules(
        spark, [(pattern, "block") for pattern in queries.BLOCKED_PATTERNS]
    )
    rules_df = make_site_rules(spark, queries.SITE_RULES).union(pattern_rules_df)
    actual = collect_sorted_tuples(
        urls.classify_urls(pages(spark, enumerate(expected)), rules_df)
    )
    assert dict(zip(expected, (row[1:] for row in actual), strict=True)) == expected


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_indexed_lookup_matches_cross_join(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(6)
    page_urls = [
        "x://" + "".join(rng.choices(["a", "B", "ab", ".", "/", "-", "é"], k=9))
        for _ in range(400)
    ]
    patterns = {
        rng.choice(["", "||"]) + "".join(rng.choices("ab.^*/", k=rng.randint(4, 6)))
        for _ in range(80)
    }
    rules_df = make_pattern_rules(spark, [(pattern, "block") for pattern in patterns])
    pages_df = pages(spark, enumerate(page_urls))
    matches_df = (
        pages_df.select("page_id", "url")
        .crossJoin(rules_df)
        .filter("regexp_like(url, regex)")
    )
    longest_matches = {
        page_id: name
        for _, name, page_id in collect_sorted_tuples(
            matches_df.selectExpr("length(name)", "name", "page_id")
        )
    }
    assert 50 < len(longest_matches)
    assert collect_sorted_tuples(
        urls.classify_urls(pages_df, rules_df), "page_id", "pattern"
    ) == [(n, longest_matches.get(n)) for n in range(400)]


def test_indexes_rule_by_rarest_token(spark):
    tokens_df = create_df(
        spark, {"token": "string"}, zip(["com"] * 9 + ["en"] * 2 + ["example"] * 5)
    )
    rules_df = make_site_rules(spark, [("example.com", "/en/x", "block")]).union(
        make_pattern_rules(spark, [("com*en", "block")])
    )
    with scratch.ScratchSpace() as scratch_space:
        indexed = collect_sorted_tuples(
            urls.build_rule_index(rules_df, tokens_df, scratch_space), "name", "token"
        )
        assert indexed == [("com*en", ""), ("example.com/en/x", "en")]


def test_handles_edge_case_pages_and_rules(spark):
    long_path = "/" + "a/" * 100_000
    pages_df = pages(
        spark,
        [
            (None, None),
            (1, ""),
            (2, "x://a.org"),
            (2, "x://a.org"),
            (2, f"x://b.org{long_path}bad"),
        ],
    )
    tied_rules = [
        ("a.org", None, "allow"),
        ("A.org", "", "block"),
        ("a.org", None, "allow"),
    ]
    rules_df = make_site_rules(
        spark, [*tied_rules, (None, "/", "block"), ("org", "/", None)]
    )
    result_df = urls.classify_urls(
        pages_df,
        rules_df.union(
            make_pattern_rules(spark, [("^bad^", "allow"), (None, "allow")])
        ),
        default="block",
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "", "", None, "block", None),
        *[(2, "a.org", "", "a.org", "block", None)] * 2,
        (2, "b.org", f"{long_path}bad", None, "allow", "^bad^"),
        (None, "", "", None, "block", None),
    ]
    assert urls.classify_urls(pages_df.limit(0), rules_df).isEmpty()
    assert (
        collect_sorted_tuples(
            urls.classify_urls(pages_df, make_site_rules(spark, [])), "verdict"
        )
        == [("allow",)] * 5
    )


def test_sample_results_match_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/pages.parquet").create_view("pages")
        expected = connection.sql(URL_SITE_RULES).to_arrow_table().to_pylist()
    assert_same_rows(
        collect_dicts(queries.url_verdicts(spark, sample_folder)), expected
    )
