"""Tests that the Bloom-filtered join matches brute-force rule evaluation. All sites here are fictitious."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sidewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    build_bloom_filter,
    filter_urls,
    build_url_rules,
    probe_bloom_filter,
)
from tests.builders import create_df, collect_as_dict, collect_sorted_rows
from tests.llm.corpora import sort_rows, with_clashes

PAGE = "page_id long, url string"
RULE = "host string, path string, verdict string"


def run_url_filter(spark, pages, rules, **kwargs):
    tables = create_df(spark, pages, PAGE), create_df(spark, rules, RULE)
    return filter_urls(*map(with_clashes, tables), **kwargs)


def brute_force_url_filter(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + path_prefix), verdict == BLOCK, domain + path_prefix, verdict)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, False, None, ALLOW))[2:]


@pytest.mark.parametrize(
    "max_filter_bytes", [64, 1 << 20], ids=["overfull filter", "roomy filter"]
)
def test_longest_matching_rule_takes_precedence(spark, max_filter_bytes):
    rng = random.Random(6)

    def make_host(n_labels):
        labels = rng.choices(["a", "b", "ab", "www", "é"], k=n_labels)
        return ".".join([*labels, rng.choice(["test", "example"])])

    def make_path():
        return "/" + "".join(rng.choices(["en/", "EN/", "e", "x/"], k=rng.randrange(4)))

    rules = [
        (make_host(rng.randint(1, 3)), make_path(), rng.choice([ALLOW, BLOCK]))
        for _ in range(300)
    ]
    urls = [
        f"https://{make_host(rng.randrange(5)).title()}{make_path()}{suffix}"
        for suffix in ["", "?a=/", "#/en"] * 300
    ]
    urls += [
        None,
        "",
        "a.test/en/",
        "://",
        "x://?a.test/",
        f"x://{'a.' * 50_000}test/{'x/' * 50_000}",
    ]
    pages = [
        *enumerate(urls),
        (0, urls[0]),
        (0, urls[1]),
        (None, urls[2]),
        (None, None),
    ]
    incomplete_rules = [(None, "/", BLOCK), ("test", "/", None)]
    result = run_url_filter(
        spark, pages, rules + incomplete_rules, max_filter_bytes=max_filter_bytes
    )
    expected = [
        (page_id, *brute_force_url_filter(url, rules)) for page_id, url in pages
    ]
    assert collect_sorted_rows(
        result, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_url_normalization_prevents_blocklist_bypass(spark):
    obfuscated = [
        "me@BAD.test:80/shop/",
        "bad.test./shop/x",
        "bad.test//%73hop/",
        "bad.test/a/../shop/.",
    ]
    allowed = [
        "bad.test/shop%2F",
        "bad.test/%zz%ff+",
        "notbad.test/shop/",
        "bad.test@good.test/shop/",
    ]
    pages_df = create_df(
        spark, enumerate(f"http://{url}" for url in obfuscated + allowed), PAGE
    )
    blocklist_df = create_df(
        spark,
        [("HTTPS://Bad.Test:443/shop/?ref=1",), (None,), ("no url",)],
        "url string",
    )
    verdicts = collect_as_dict(
        filter_urls(pages_df, build_url_rules(blocklist_df)), "page_id", "verdict"
    )
    assert verdicts == dict(
        enumerate([BLOCK] * len(obfuscated) + [ALLOW] * len(allowed))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(200_000).select(
        "id", F.format_string("site%d.test/", "id").alias("rule")
    )
    n_blocks = 10_000 * 16 // 512
    matched_df = probe_bloom_filter(
        keys_df, build_bloom_filter(keys_df.filter("id < 10000"), n_blocks), n_blocks
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000 and 0 < false_positives < 400


def test_empty_inputs(spark):
    assert run_url_filter(spark, [], [("test", None, BLOCK)]).isEmpty()
    unmatched_df = run_url_filter(spark, [(1, "http://a.test/")], [], default=BLOCK)
    assert collect_sorted_rows(unmatched_df, "rule", "verdict") == [(None, BLOCK)]
