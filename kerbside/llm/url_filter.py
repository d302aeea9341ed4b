"""URL classification with site rules and association rules, using only Spark SQL and MLlib.

FP-growth finds frequent itemsets of tokens in labelled URLs. Itemsets that predict a verdict with
enough support and confidence become rules (Liu et al., 1998). An inverted index from tokens to
rules then narrows each URL down to a few candidate rules.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import prepare_for_skew_join, tiled_join, union_all
from kerbside.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query string. The host group includes any port and user name.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support double, rarest string"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct lower-case tokens, prefixed by component, such as ``path:news``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    ``rule`` and ``verdict`` are null if no rule matches. Ties are broken by the longer host, then
    in favour of blocking. A URL that is null or lacks ``://`` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    best_match = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(
        site_rules, key=lambda r: (len(r.name), len(r.host), r.verdict), reverse=True
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        is_match = host_matches & path.startswith(rule.path)
        best_match = best_match.when(is_match, F.lit([rule.name, rule.verdict]))
    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.95,
    tree_depth: int = 12,
) -> DataFrame:
    """Mine rules (``tokens, verdict, confidence, support``) from ``url`` and ``verdict`` pairs.

    Every labelled row is counted with all its tokens, including duplicate rows; rows without a
    verdict are ignored. A rule is pruned if removing one of its tokens gives a rule with equal or
    higher confidence.

    FP-growth enumerates every subset of a frequent itemset, so the FP-tree only includes URLs with
    at most ``tree_depth`` frequent tokens. Itemsets in longer URLs are mined level by level, and
    both sets of candidates are then counted over all URLs, so the depth never affects the result.
    """
    examples = materialize(
        labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
            F.monotonically_increasing_id().alias("example"),
            tokenize_url(F.col("url")).alias("tokens"),
            "verdict",
        )
    )
    if not (n_examples := examples.count()):
        return examples.select(
            F.inline(F.lit(None).cast(f"array<struct<{_RULES_SCHEMA}>>"))
        )
    counter = _ItemsetCounter(examples, min_support * n_examples, tree_depth)
    verdict_counts = F.stack(
        F.lit(2), F.lit(ALLOW), "n_allowed", F.lit(BLOCK), "n_blocked"
    )
    rules = materialize(
        union_all([counter.from_tree(min_support), *counter.beyond_tree()])
        .distinct()
        .select("tokens", "rarest", "n_urls", verdict_counts.alias("verdict", "n"))
        .withColumns(
            {"confidence": F.expr("n / n_urls"), "support": F.col("n") / n_examples}
        )
        .filter(
            (F.col("n") >= counter.min_urls) & (F.col("confidence") >= min_confidence)
        )
        .select("tokens", "verdict", "confidence", "support", "rarest")
    )
    return materialize(_prune_redundant_rules(rules))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``mined_rule``: the best rule whose tokens all occur in the ``url``, or null.

    Rules are ranked by highest confidence, then highest support, then fewest tokens, then allow
    before block. Each rule is indexed under its rarest token only, so a token common to every URL
    does not fan out to many candidate rules.
    """
    rule = F.struct("tokens", "verdict", "confidence", "support")
    inverted_index = materialize(
        rules.withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(
            F.collect_list(F.when(F.col("token") == F.col("rarest"), rule)).alias(
                "posted"
            )
        )
    )

    def build_sort_key(rule: Column) -> Column:
        sort_cols = (
            -rule["confidence"],
            -rule["support"],
            F.size(rule["tokens"]),
            rule["verdict"],
        )
        return F.struct(*sort_cols, rule.alias("rule"))

    url_hash = F.unhex(F.sha2("url", 256)).alias("key")
    matches = F.filter(
        "posted", lambda rule: F.size(F.array_except(rule["tokens"], "known")) == 0
    )
    best_rules = (
        pages.select(url_hash, tokenize_url(F.col("url")).alias("tokens"))
        .select("key", F.explode_outer("tokens").alias("token"))
        .join(inverted_index, "token")
        .groupBy("key")
        .agg(F.collect_set("token"), F.flatten(F.collect_set("posted")))
        .toDF("key", "known", "posted")
        .select(
            "key",
            F.array_min(F.transform(matches, build_sort_key))["rule"].alias(
                "mined_rule"
            ),
        )
    )
    keyed_pages = pages.drop("mined_rule").select(url_hash, F.struct("*").alias("row"))
    return keyed_pages.join(prepare_for_skew_join(best_rules), "key", "left").select(
        "row.*", "mined_rule"
    )


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], rules: DataFrame | None = None
) -> DataFrame:
    """Set each row's ``verdict`` from its site rule, then its best mined rule, defaulting to allow.

    If ``rules`` is not given, rules are mined from the pages labelled by the site rules, which
    generalizes the site list to similar URLs. The output includes the columns added by both steps.
    """
    labelled = apply_site_rules(pages, site_rules)
    matched = match_rules(labelled, mine_rules(labelled) if rules is None else rules)
    return matched.withColumn(
        "verdict", F.coalesce("verdict", "mined_rule.verdict", F.lit(ALLOW))
    )


class _ItemsetCounter:
    """Generate and count candidate itemsets from the frequent tokens of each labelled URL.

    Each output row has the itemset's sorted ``tokens``, its ``rarest`` token, and counts of the
    URLs that contain it: ``n_urls``, ``n_allowed``, ``n_blocked``, and ``n_long`` (URLs too long
    for the FP-tree).
    """

    def __init__(self, examples: DataFrame, min_urls: float, tree_depth: int):
        self.min_urls = min_urls
        self._is_long = F.size("basket") > tree_depth
        url_tokens = examples.select(
            "example", "verdict", F.explode_outer("tokens").alias("token")
        )
        token_counts = url_tokens.groupBy("token").count()
        self._frequent = materialize(token_counts.filter(F.col("count") >= min_urls))
        basket = F.sort_array(
            F.collect_list(F.when(F.isnotnull("count"), F.col("token")))
        )
        by_url = url_tokens.join(self._frequent, "token", "left").groupBy(
            "example", "verdict"
        )
        self._urls = materialize(by_url.agg(basket.alias("basket")).drop("example"))
        self._distinct = materialize(self._urls.groupBy("basket", "verdict").count())

    def from_tree(self, min_support: float) -> DataFrame:
        """Count the itemsets that FP-growth finds frequent together with a verdict.

        Long URLs contribute only to FP-growth's total transaction count.
        """
        labelled_basket = F.array_append("basket", F.col("verdict"))
        items = (
            F.when(self._is_long, F.array("verdict"))
            .otherwise(labelled_basket)
            .alias("items")
        )
        itemsets = (
            FPGrowth(minSupport=min_support).fit(self._urls.select(items)).freqItemsets
        )
        tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
        with_verdict = itemsets.filter(F.size(tokens).between(1, F.size("items") - 1))
        return self._counted(with_verdict.select(tokens.alias("tokens")))

    def beyond_tree(self) -> Iterator[DataFrame]:
        """Yield counts for the candidate itemsets in long URLs, level by level as in Apriori.

        An itemset is extended only if it is frequent, its URLs have mixed verdicts, and each of its
        tokens reduces its support. Otherwise every longer rule would be infrequent or redundant.
        """
        if (long_baskets := self._distinct.filter(self._is_long)).isEmpty():
            return
        singletons = long_baskets.select(F.explode("basket").alias("token")).distinct()
        candidates = singletons.select(F.array("token"), F.lit(math.inf)).toDF(
            "tokens", "n_without"
        )
        count_cols = "n_allowed", "n_blocked"
        is_frequent_and_mixed = (F.least(*count_cols) > 0) & (
            F.greatest(*count_cols) >= self.min_urls
        )
        while not candidates.isEmpty():
            yield (counts := materialize(self._counted(candidates)))
            extendable = counts.filter(
                is_frequent_and_mixed & (F.col("n_long") > 0)
            ).join(candidates, "tokens")
            candidates = materialize(
                _generate_candidate_itemsets(extendable.filter("n_urls < n_without"))
            )

    def _counted(self, itemsets: DataFrame) -> DataFrame:
        """Count each itemset over all URLs, joining only to baskets containing its rarest token."""
        indexed_itemsets = materialize(
            itemsets.select("tokens", F.explode("tokens").alias("token"))
            .join(self._frequent, "token")
            .groupBy("tokens")
            .agg(F.min(F.struct("count", "token"))["token"].alias("rarest"))
        )
        conditions = {
            "n_urls": F.lit(True),
            "n_allowed": F.col("verdict") == ALLOW,
            "n_blocked": F.col("verdict") == BLOCK,
            "n_long": self._is_long,
        }
        return (
            self._distinct.withColumn("rarest", F.explode("basket"))
            .join(indexed_itemsets, "rarest")
            .filter(F.size(F.array_except("tokens", "basket")) == 0)
            .groupBy("tokens", "rarest")
            .agg(
                *(
                    F.sum(F.col("count") * cond.cast("int")).alias(name)
                    for name, cond in conditions.items()
                )
            )
        )


def _generate_candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate the (k+1)-itemsets whose k-subsets are all in ``itemsets`` (Apriori join and prune).

    ``n_without`` is the minimum URL count among those subsets.
    """
    itemsets = materialize(itemsets.select("tokens", "n_urls"))
    prefix = F.slice("tokens", 1, F.size("tokens") - 1)
    last_token = F.element_at("tokens", -1)
    split_itemsets = itemsets.select(prefix.alias("stem"), last_token.alias("last"))
    return (
        tiled_join(split_itemsets, split_itemsets.toDF("stem", "next"), ["stem"])
        .filter("last < next")
        .select(F.concat("stem", F.array("last", "next")).alias("tokens"))
        .withColumn("shorter", F.explode(_leave_one_out_subsets()))
        .join(itemsets.toDF("shorter", "n_urls"), "shorter")
        .groupBy("tokens")
        .agg(F.min("n_urls").alias("n_without"), F.count("*").alias("n_growing"))
        .filter(F.col("n_growing") == F.size("tokens"))
    )


def _leave_one_out_subsets() -> Column:
    return F.transform("tokens", lambda token: F.array_remove("tokens", token))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    simpler_rules = rules.selectExpr(
        "tokens AS shorter", "verdict", "confidence AS simpler_confidence"
    )
    redundant_rules = (
        rules.withColumn("shorter", F.explode(_leave_one_out_subsets()))
        .join(simpler_rules, ["shorter", "verdict"])
        .filter(F.col("simpler_confidence") >= F.col("confidence"))
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")
