"""Tests for URL rule mining and classification. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from hemline.llm.queries import SITE_RULES
from hemline.llm.url_filter import MiningSettings, classify_urls, mine_rules, url_tokens
from tests.compare import assert_same_rows
from tests.llm.samples import table, add_conflicting_columns

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "tokens array<string>, confidence double, support double"


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs with 1% label noise, blocking one host and two words only when they co-occur."""
    rng, rows = random.Random(seed), []
    for number in range(count):
        host = rng.choice(["bets", "news", "shop", "wiki"])
        offer = rng.choice(["free", "new", "old"])
        item = rng.choice(["pills", "maps", "tea"])
        blocked = host == "bets" or (offer, item) == ("free", "pills")
        rows.append(
            (
                f"http://{host}.test/{offer}-{item}/{seed}{number}",
                blocked != (rng.random() < 0.01),
            )
        )
    return rows


def test_mined_rules_match_brute_force_and_predict_held_out_labels(spark):
    train_df = table(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1500, 1))
    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, blocked in train_df.select(
        url_tokens(F.col("url")), "blocked"
    ).collect():
        itemsets = [
            itemset
            for size in range(1, 5)
            for itemset in combinations(sorted(tokens), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * blocked)
    candidates = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 10 and count / total_counts[itemset] >= 0.9
    }
    minimal_itemsets = [
        itemset
        for itemset in candidates
        if not candidates.intersection(combinations(itemset, len(itemset) - 1))
    ]

    duplicates_and_nulls_df = table(
        spark,
        LABELLED_URLS_SCHEMA,
        [train_df.first()] * 900 + [(None, True), ("http://a.test/", None)],
    )
    rules_df = mine_rules(
        add_conflicting_columns(train_df.union(duplicates_and_nulls_df))
    )
    assert_same_rows(
        rules_df.select(F.array_join("tokens", " "), "confidence", "support").collect(),
        [
            (
                " ".join(itemset),
                blocked_counts[itemset] / total_counts[itemset],
                blocked_counts[itemset] / 1500,
            )
            for itemset in minimal_itemsets
        ],
    )
    assert {("host:bets",), ("path:free", "path:pills")} <= set(minimal_itemsets)
    classified_df = classify_urls(
        table(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(500, 2)), [], rules_df
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 485
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_site_rules_take_precedence_and_highest_confidence_full_match_is_reported(
    spark,
):
    mined_rules = [
        (["path:a"], 0.9, 0.5),
        (["path:a", "query:b"], 1.0, 0.1),
        (["host:b", "path:a"], 1.0, 0.1),
    ]
    expected = [
        ("http://shop.com/a", "com/", "allow", "path:a"),
        ("http://m.example.com/en/", "example.com/en/", "block", None),
        ("http://m.WWW.example.com/en/", "www.example.com/en/", "allow", None),
        ("http://x.org/A/b", None, "block", "path:a"),
        ("http://x.org/a?b=1", None, "block", "path:a query:b"),
        ("http://b.org/a?b=1", None, "block", "host:b path:a"),
        ("http://x.org/" + "long/" * 50_000 + "a", None, "block", "path:a"),
        ("http://a.org/?b#a", None, "allow", None),
        (None, None, "allow", None),
    ] * 2
    pages_df = add_conflicting_columns(
        table(spark, "url string", expected),
        "rule",
        "verdict",
        "mined_rule",
        "host",
        "confidence",
    )
    classified_df = classify_urls(
        pages_df, SITE_RULES, table(spark, RULES_SCHEMA, mined_rules)
    )
    assert_same_rows(
        classified_df.select("url", "rule", "verdict", "mined_rule").collect(), expected
    )


def test_token_limit_bounds_rule_count_when_urls_share_many_tokens(spark):
    path = "/".join(f"word{number}" for number in range(60))
    rows = [(f"http://a.test/{path}/{number}", True) for number in range(50)]
    assert (
        mine_rules(
            table(spark, LABELLED_URLS_SCHEMA, rows),
            MiningSettings(tokens_per_example=5),
        ).count()
        == 5
    )


def test_empty_input_returns_no_rows_and_unblocked_urls_yield_no_rules(spark):
    empty_df = table(spark, LABELLED_URLS_SCHEMA, [])
    assert classify_urls(empty_df, SITE_RULES, mine_rules(empty_df)).collect() == []
    assert (
        mine_rules(
            table(
                spark,
                LABELLED_URLS_SCHEMA,
                [(f"http://a.test/{number}", False) for number in range(30)],
            )
        ).count()
        == 0
    )
