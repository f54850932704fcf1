"""Tests for URL rule mining and classification. All URLs are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest

from deedlake import scratch
from deedlake.llm import url_filter
from deedlake.llm.queries import LISTED_URL_RULES
from deedlake.llm.url_filter import ALLOW, BLOCK, ListedRule
from tests.llm.support import with_extra_columns
from tests.support import row_multiset, make_df, explain_plan

MIN_COUNT, MIN_CONFIDENCE = 12, 0.9


def make_pages_df(spark, urls):
    return with_extra_columns(
        make_df(spark, enumerate(urls), "page_id long, url string")
    )


def make_labelled_df(spark, rows):
    return with_extra_columns(make_df(spark, rows, "url string, verdict string"))


def generate_examples(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) rows, blocking only "cheap-pills" hosts and "casino" paths."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        name = f"{rng.choice(['cheap', 'good', 'old'])}-{rng.choice(['pills', 'books', 'maps'])}"
        segment = rng.choice(["news", "shop", "help", "casino"])
        url = f"http://{name}.{rng.choice(['test', 'example'])}/{segment}/{i}"
        rows.append(
            (url, BLOCK if name == "cheap-pills" or segment == "casino" else ALLOW)
        )
    return rows


def reference_tokenize(url):
    host, _, path = url.removeprefix("http://").partition("/")
    words = re.sub(r"\d+", "0", path).split("/")
    return sorted(
        [f"host:{w}" for w in re.split("[.-]", host)] + [f"path:{w}" for w in words]
    )


def brute_force_rules(rows):
    counts = Counter(
        (tokens, label)
        for url, verdict in rows
        for size in range(1, len(reference_tokenize(url)) + 1)
        for tokens in itertools.combinations(reference_tokenize(url), size)
        for label in (verdict, None)
    )
    strong_rules = {
        (tokens, verdict): count / counts[tokens, None]
        for (tokens, verdict), count in counts.items()
        if verdict
        and count >= MIN_COUNT
        and count / counts[tokens, None] >= MIN_CONFIDENCE
    }
    return {
        (confidence, counts[tokens, verdict], verdict, tokens)
        for (tokens, verdict), confidence in strong_rules.items()
        if all(
            strong_rules.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(tokens, len(tokens) - 1)
        )
    }


@pytest.fixture(scope="module")
def mined(spark):
    edge_cases = [
        (None, ALLOW),
        ("", BLOCK),
        ("http://old-maps.test/news/1", None),
        ("x", "maybe"),
    ]
    labelled_df = make_labelled_df(spark, generate_examples(1, 400) + edge_cases)
    return scratch.materialize(
        url_filter.mine_rules(labelled_df, 0.01, MIN_COUNT, MIN_CONFIDENCE)
    )


@pytest.fixture(scope="module")
def no_rules(spark):
    return url_filter.mine_rules(make_labelled_df(spark, []))


def test_mined_rules_match_brute_force(mined):
    actual = {
        (r.confidence, r.support, r.verdict, tuple(r.tokens)) for r in mined.collect()
    }
    assert actual == brute_force_rules(generate_examples(1, 400))
    assert {tokens for _, _, verdict, tokens in actual if verdict == BLOCK} == {
        ("host:cheap", "host:pills"),
        ("path:casino",),
    }


def test_index_lookup_finds_best_rule_for_unseen_urls(spark, mined):
    rows = generate_examples(2, 150)
    rules = brute_force_rules(generate_examples(1, 400))
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, [url for url, _ in rows]), [], mined
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", explain_plan(classified_df)
    )
    for row in classified_df.collect():
        url, verdict = rows[row.page_id]
        best_rule = max(
            (rule for rule in rules if set(rule[3]) <= set(reference_tokenize(url))),
            default=None,
        )
        assert (row.verdict, row.mined_rule) == (
            verdict,
            best_rule and " ".join(best_rule[3]),
        )


def test_listed_rules_override_mined_rules_and_ties_resolve_to_block(spark, mined):
    listed_rules = [
        ListedRule(ALLOW, "test"),
        ListedRule(ALLOW, "example"),
        ListedRule(BLOCK, "example"),
    ]
    pages = make_pages_df(
        spark, ["http://cheap-pills.test/", "http://old-maps.example/"]
    )
    classified_df = url_filter.classify_urls(pages, listed_rules, mined)
    assert row_multiset(classified_df, "rule", "verdict") == {
        ("test/", ALLOW): 1,
        ("example/", BLOCK): 1,
    }


def test_parses_host_and_path_and_matches_longest_listed_rule(spark, no_rules):
    long_path = "/en/" + "a/" * 200_000
    expected = {
        "https://W.Example.NET/en/1?x=/de/": (
            "w.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/1#top": ("example.net", "/EN/1", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "http://É.org/fr/a\nb://c.net/": (
            "É.org",
            "/fr/a\nb://c.net/",
            "org/fr/",
            ALLOW,
        ),
        f"://net{long_path}": ("net", long_path, "net/", BLOCK),
        "example.net/x": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, expected), LISTED_URL_RULES, no_rules
    )
    assert [row[1:5] for row in classified_df.orderBy("page_id").collect()] == list(
        expected.values()
    )


def test_handles_duplicates_null_ids_and_empty_input(spark, mined):
    pages = make_df(
        spark, [(None, "http://a.test/casino")] * 2, "page_id long, url string"
    )
    assert row_multiset(
        url_filter.classify_urls(pages, [], mined), "page_id", "verdict"
    ) == {(None, BLOCK): 2}
    assert url_filter.classify_urls(make_pages_df(spark, []), [], mined).collect() == []


def test_mining_avoids_combinatorial_explosion_on_frequent_long_url(spark):
    words = [f"w{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    url = f"http://{'.'.join(words)}/{'/'.join(words)}?{'=1&'.join(words)}"
    rules = url_filter.mine_rules(make_labelled_df(spark, [(url, BLOCK)] * 20))
    assert sorted(row.tokens for row in rules.collect()) == [
        [f"{component}:{word}"]
        for component in ("host", "path", "query")
        for word in words
    ] + [["value:0"]]


def test_matches_tokens_at_any_url_depth(spark, mined):
    deep_path = "/".join(map("".join, itertools.product("abcdefghijkl", repeat=4)))
    urls = [
        f"http://a.test/{deep_path}/casino/x",
        "http://a.b.c.d.e.f.cheap-pills.test/",
    ]
    assert row_multiset(
        url_filter.classify_urls(make_pages_df(spark, urls), [], mined),
        "mined_rule",
        "verdict",
    ) == {
        ("path:casino", BLOCK): 1,
        ("host:cheap host:pills", BLOCK): 1,
    }


def test_support_and_confidence_use_all_tokens_of_long_urls(spark):
    padding = "/".join(f"pad{letter}" for letter in "abcdefghijklmn")
    rows = [
        (url.replace(".test/", f".test/{padding}/"), label)
        for url, label in generate_examples(1, 400)
    ]
    rules_df = url_filter.mine_rules(
        make_labelled_df(spark, rows), 0.01, MIN_COUNT, MIN_CONFIDENCE, 6
    )
    rules = rules_df.collect()
    block_itemsets = {tuple(rule.tokens) for rule in rules if rule.verdict == BLOCK}
    assert block_itemsets == {("host:cheap", "host:pills"), ("path:casino",)}
    for rule in rules:
        labels = [
            label
            for url, label in rows
            if set(rule.tokens) <= set(reference_tokenize(url))
        ]
        assert rule.support == labels.count(rule.verdict) >= MIN_COUNT
        assert rule.confidence == rule.support / len(labels) >= MIN_CONFIDENCE


def mine_sorted_rules(spark, rows, **kwargs):
    labelled_df = make_labelled_df(spark, rows)
    rules = url_filter.mine_rules(
        labelled_df, 0.01, MIN_COUNT, MIN_CONFIDENCE, **kwargs
    ).collect()
    counts = Counter(token for url, _ in rows for token in reference_tokenize(url))
    assert all(
        r.key in r.tokens and counts[r.key] == min(map(counts.get, r.tokens))
        for r in rules
    )
    return sorted((r.confidence, r.support, r.verdict, tuple(r.tokens)) for r in rules)


def test_mines_long_url_rule_whose_tokens_predict_opposite_labels(spark):
    template = "en/shop/category/item/view/all/new/top/list"
    rows = (
        [(f"http://cheap.test/{template}/pills", BLOCK)] * 15
        + [(f"http://cheap.test/{template}/books", ALLOW)] * 5
        + [(f"http://good.test/{template}/pills", ALLOW)] * 40
        + [(f"http://good.test/{template}/books", BLOCK)] * 10
    )
    actual = mine_sorted_rules(spark, rows)
    assert (1.0, 15, BLOCK, ("host:cheap", "path:pills")) in actual
    assert actual == sorted(brute_force_rules(rows))


@pytest.mark.parametrize("basket_tokens", [11, 20])
def test_rules_from_long_varied_urls_match_brute_force(spark, basket_tokens):
    rng, rows = random.Random(3), []
    segments = ["a/b", "c/d", *"efghijklm"]
    for i in range(300):
        sampled = [segment for segment in segments if not i or rng.random() < 0.65]
        is_blocked = ({"a/b", "c/d", "e"} <= set(sampled)) != (rng.random() < 0.08)
        rows.append(
            (f"http://test/{'/'.join(sampled)}", BLOCK if is_blocked else ALLOW)
        )
    actual = mine_sorted_rules(spark, rows, basket_tokens=basket_tokens)
    assert actual == sorted(brute_force_rules(rows))
    assert max(len(tokens) for *_, tokens in actual) > 5


def test_classifies_by_query_values_and_fragments(spark):
    suffix_verdicts = {
        "?q=casino": BLOCK,
        "?q=books": ALLOW,
        "#poker": BLOCK,
        "#maps": ALLOW,
    }
    rows = [
        (f"http://a.test/search{suffix}", verdict)
        for suffix, verdict in suffix_verdicts.items()
    ]
    rules = url_filter.mine_rules(make_labelled_df(spark, rows * 20))
    classified_df = url_filter.classify_urls(
        make_pages_df(spark, [url for url, _ in rows]), [], rules
    )
    assert [
        (row.mined_rule, row.verdict)
        for row in classified_df.orderBy("page_id").collect()
    ] == [
        ("value:casino", BLOCK),
        ("value:books", ALLOW),
        ("fragment:poker", BLOCK),
        ("fragment:maps", ALLOW),
    ]


def test_query_values_and_fragments_are_decoded_and_tokenized(spark):
    # The malformed percent-encodings are synthetic test cases.
    expected = {
        "?q=Big+%63asino%20x&p=27": "query:p query:q value:0 value:big value:casino value:x",
        "?&flag&to=b.test/x=y": "query:flag query:to value:b value:test value:x value:y",
        "?q=50%+caf%C3%A9%FF%": "query:q value:0 value:café",
        "#/Top-3?a=b\n#c": "fragment:0 fragment:a fragment:b fragment:c fragment:top",
        "?q=#": "query:q",
    }
    pages = make_pages_df(spark, [f"http://{suffix}" for suffix in expected]).orderBy(
        "page_id"
    )
    actual = pages.select(url_filter.url_tokens("url")).collect()
    assert [" ".join(tokens) for (tokens,) in actual] == list(expected.values())
