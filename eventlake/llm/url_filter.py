"""Classify URLs using site rules, falling back to weighted keyword scoring."""

import string
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.blocks import Fields, sanitise_text, with_computed_fields

# A URL is blocked when the total weight of its distinct terms reaches this threshold.
BLOCKING_WEIGHT = 10

# Blocked terms reach the threshold alone; suspicious and clickbait terms only in combination.
_BLOCKED_TERMS = "camgirl casino cialis hentai keygen porn porno viagra warez xxx"
_SUSPICIOUS_TERMS = (
    "ads adult bet bets betting crack escort jackpot payday pills poker sex slots spam"
)
_CLICKBAIT_TERMS = "bonus cash cheap click farm free hot prize track win"
TERM_WEIGHTS = {
    **dict.fromkeys(_BLOCKED_TERMS.split(), BLOCKING_WEIGHT),
    **dict.fromkeys(_SUSPICIOUS_TERMS.split(), 6),
    **dict.fromkeys(_CLICKBAIT_TERMS.split(), 4),
}


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Iterable[SiteRule] = (),
    vocabulary: Mapping[str, int] = TERM_WEIGHTS,
) -> DataFrame:
    """Add an allow or block ``verdict`` for each row's ``url``, plus the columns that explain it.

    ``host`` follows the first ``://``, with A-Z lowercased, and ``path`` runs from there to any
    query or fragment. The longest matching ``rule`` takes precedence, with ties going to the first.

    If no rule matches, the whole URL is percent-decoded, lowercased and scored against the
    vocabulary. A term only matches if it has no adjacent letter, so "sex" does not match "essex".
    Strict terms reach the blocking threshold alone; soft terms only in combination. ``terms`` lists
    the distinct matches, ``n_strict`` and ``n_soft`` count them, and ``weight`` is their total.

    A null URL, or one without ``://``, has an empty host and path and no rule. URLs are never
    truncated. Rows are classified independently and none are dropped. Input columns are preserved
    unless an output column has the same name.
    """
    score_schema = "terms array<string>, n_strict long, n_soft long, weight long"
    scored_df = with_computed_fields(
        pages, [sanitise_text("url")], _TermFinder(vocabulary), score_schema
    )
    host, path = (
        F.regexp_extract(sanitise_text("url"), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    lower_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    null_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    matched_rule = F.coalesce(*map(_match_site_rule, sorted_rules), null_rule)
    term_verdict = F.when(F.col("weight") >= BLOCKING_WEIGHT, "block").otherwise(
        "allow"
    )
    with_rule_df = scored_df.withColumns({"host": lower_host, "path": path}).withColumn(
        "rule", matched_rule
    )
    verdict = F.coalesce("rule.verdict", term_verdict)
    return with_rule_df.withColumns({"rule": F.col("rule.name"), "verdict": verdict})


def _match_site_rule(rule: SiteRule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    rule_struct = F.struct(
        F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
    )
    return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)


class _TermFinder:
    """Single-pass URL term matcher using an Aho-Corasick automaton built once per task."""

    def __init__(self, vocabulary: Mapping[str, int]):
        self.weights = {
            term.lower(): weight for term, weight in vocabulary.items() if term
        }

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def terms_in(self, url: str) -> list[str]:
        text = f" {unquote(url).lower()} "
        matches = self.automaton.iter(text) if self.weights else ()
        whole_word_terms = (
            term
            for end_index, term in matches
            if not text[end_index - len(term)].isalpha()
            and not text[end_index + 1].isalpha()
        )
        return sorted(set(whole_word_terms))

    def __call__(self, urls: pa.Array) -> Fields:
        terms = [self.terms_in(url) for url in urls.to_pylist()]
        weights = [[self.weights[term] for term in url_terms] for url_terms in terms]
        return {
            "terms": terms,
            "n_strict": [
                sum(weight >= BLOCKING_WEIGHT for weight in url_weights)
                for url_weights in weights
            ],
            "n_soft": [
                sum(weight < BLOCKING_WEIGHT for weight in url_weights)
                for url_weights in weights
            ],
            "weight": [sum(url_weights) for url_weights in weights],
        }
