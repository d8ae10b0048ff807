"""URL filtering using only DataFrame functions and MLlib's FP-growth.

Curated site rules take precedence. Other URLs are blocked if they contain a token combination that
is both frequent and nearly always blocked among labelled URLs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemline.llm.sampling import sample_keys
from hemline.llm.text import ascii_lower, create_constant_table, extract_words
from hemline.operators.joins import LookupTable
from hemline.runtime import cached, materialize, materialize_with_metric

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TOKEN_PATTERN = r"[a-z\P{ASCII}][a-z0-9\P{ASCII}]*"
# Every URL token contains a colon, so none can collide with this label.
_BLOCKED_LABEL = "blocked"
_RULE_SCHEMA = "tokens: array<string>, confidence: double, support: double"


@dataclass(frozen=True)
class SiteRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds and limits for association rule mining.

    A rule must match at least ``min_examples`` blocked examples, making up at least ``min_support`` of all
    examples and ``min_confidence`` of its matches. Rules are fitted on a hash sample of at most ``max_examples``
    distinct labelled URLs, each contributing its ``tokens_per_example`` most predictive tokens.
    This bounds the number of itemsets by ``2 ** (tokens_per_example + 1) / min_support``.
    """

    min_support: float = 0.002
    min_confidence: float = 0.9
    min_examples: int = 10
    max_examples: int = 1_000_000
    tokens_per_example: int = 8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct host, path and query tokens, prefixed like ``host:shop``. Bare numbers are skipped."""

    def extract_prefixed_tokens(prefix: str, group: int) -> Column:
        return F.transform(
            extract_words(_url_part(url, group), _TOKEN_PATTERN),
            lambda word: F.concat(F.lit(f"{prefix}:"), word),
        )

    return F.array_distinct(
        F.concat(
            extract_prefixed_tokens("host", 1),
            extract_prefixed_tokens("path", 2),
            extract_prefixed_tokens("query", 3),
        )
    )


def match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            site_rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def mine_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine block rules (``tokens``, ``confidence``, ``support``) from rows of ``url`` and boolean ``blocked``.

    A rule is pruned if removing one token gives another rule. Rows with nulls are ignored. Duplicate URLs
    count once, as blocked if any of their sampled rows is. Returns no rules if there are too few examples.
    """
    sample = sample_keys(
        labelled_urls.select("url", "blocked").dropna(), settings.max_examples
    )
    urls = (
        sample.repartition("url").groupBy("url").agg(F.max("blocked").alias("blocked"))
    )
    examples, example_count = materialize_with_metric(urls, F.count("*"))
    min_count = max(settings.min_examples, settings.min_support * example_count)
    if example_count < max(min_count, 1):
        return create_constant_table(labelled_urls.sparkSession, [], _RULE_SCHEMA)

    with cached(
        _build_transactions(examples, min_count, settings.tokens_per_example)
    ) as transactions:
        fp_growth = FPGrowth(
            minSupport=(min_count - 1e-6) / example_count,
            minConfidence=settings.min_confidence,
        )
        block_rules = fp_growth.fit(transactions).associationRules.filter(
            F.col("consequent")[0] == _BLOCKED_LABEL
        )
        rules = materialize(
            block_rules.select(
                F.array_sort("antecedent").alias("tokens"), "confidence", "support"
            )
        )
    token_subsets = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    subsets_df = rules.select(
        F.col("tokens").alias("longer"), F.explode(token_subsets).alias("tokens")
    )
    redundant_rules = subsets_df.join(rules, "tokens", "left_semi").select(
        F.col("longer").alias("tokens")
    )
    return rules.join(redundant_rules, "tokens", "left_anti")


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to ``pages`` (``url``).

    ``rule`` is the matching site rule. ``mined_rule`` is the highest-confidence mined rule whose tokens
    all appear in the URL; ties are broken by higher support, then lexicographically. The verdict comes from
    the site rule if there is one, and is otherwise ``block`` if a mined rule matches and ``allow`` if not.

    All rows are preserved, including duplicates. A null or malformed URL has an empty host and path and
    is allowed. Existing columns with the output names are replaced.
    """
    best_matches = LookupTable(
        _find_best_rule_matches(pages.select("url"), mined_rules), ["url"]
    )
    joined_df = best_matches.join(pages.drop("mined_rule", "confidence"), "left")
    parsed_df = joined_df.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )
    site_match = match_site_rule(F.col("host"), F.col("path"), site_rules)
    mined_verdict = F.when(F.col("mined_rule").isNull(), "allow").otherwise("block")
    return parsed_df.withColumns(
        {
            "rule": site_match.rule,
            "verdict": F.coalesce(site_match.verdict, mined_verdict),
        }
    )


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _build_transactions(
    examples: DataFrame, min_count: float, tokens_per_example: int
) -> DataFrame:
    """Build each example's ``items``: its frequent tokens with the highest block rates, plus the label if blocked."""
    tokens = examples.select(
        "url", "blocked", F.explode_outer(url_tokens(F.col("url"))).alias("token")
    )
    token_counts = tokens.groupBy("token").agg(
        F.count_if("blocked").alias("hits"), F.count("*").alias("uses")
    )
    frequent_tokens = (
        token_counts.filter(F.col("hits") >= min_count)
        .dropna()
        .selectExpr("token", "hits / uses AS rate")
    )
    scored_token = F.when(F.col("rate").isNotNull(), F.struct("rate", "token"))
    top_tokens = F.slice(
        F.sort_array(F.collect_list(scored_token), asc=False), 1, tokens_per_example
    )["token"]
    items = F.array_compact(
        F.array_append(top_tokens, F.when(F.col("blocked"), _BLOCKED_LABEL))
    )
    return (
        LookupTable(frequent_tokens, ["token"])
        .join(tokens, "left")
        .groupBy("url", "blocked")
        .agg(items.alias("items"))
    )


def _find_best_rule_matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best rule per URL using an inverted index that keys each rule by its rarest token across rules."""
    postings = rules.select(
        F.explode("tokens").alias("token"),
        F.struct("tokens", "confidence", "support").alias("r"),
    )
    postings_with_counts = postings.join(postings.groupBy("token").count(), "token")
    keyed_rules = postings_with_counts.groupBy("r").agg(
        F.min(F.struct("count", "token"))["token"].alias("token")
    )
    index = LookupTable(
        keyed_rules.groupBy("token").agg(F.collect_list("r").alias("rules")), ["token"]
    )

    tokenized_urls = urls.withColumn("held", url_tokens(F.col("url")))
    candidates = index.join(
        tokenized_urls.select("url", "held", F.explode("held").alias("token"))
    )
    matching_rules = F.filter(
        "rules",
        lambda rule: F.forall(
            rule.tokens, lambda token: F.array_contains("held", token)
        ),
    )
    sort_key = F.struct(
        -F.col("confidence"),
        -F.col("support"),
        F.array_join("tokens", " ").alias("text"),
    )
    return (
        candidates.select("url", F.inline(matching_rules))
        .groupBy("url")
        .agg(
            F.min(sort_key)["text"].alias("mined_rule"),
            F.max("confidence").alias("confidence"),
        )
    )
