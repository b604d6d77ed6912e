"""Scan texts for credentials using only built-in functions.

Each rule's regex is compiled to a Boolean trigram query and evaluated against an inverted index, so
the regex runs only on its candidate documents. A rule without such a query runs on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.columns import running_sums, text_or_empty
from txnlake.llm.trigram_index import (
    doc_bitmap,
    doc_block_id,
    build_index,
    find_candidates,
)
from txnlake.llm.trigram_query import MATCH_ALL, build_trigram_query, trigrams_in
from txnlake.operators.joins import lookup_join
from txnlake.sources.scratch import materialize

_EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<start: bigint, rule: int, end: bigint>>)"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose ``group`` captures the secret in each leftmost, non-overlapping match.

    The group must end where the match ends; use a lookahead for trailing context. Secrets of fewer
    than ``min_length`` code points are dropped after matching. With ``whole_match`` the span also
    covers the matched prefix, such as the name that the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*"
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{30,}"),
    SecretRule("slack_token", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:([^\s/@]{4,128})(?=@)", group=1),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (kind, start, end), for each row of ``docs``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by
    rule order; those of different rules may overlap. Null text has no spans. Rows with null or
    duplicate ids are preserved. ``index`` may be a stored ``build_index`` result for ``docs``.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    texts = docs.select(
        F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    doc_id = F.col("doc_id")

    if indexed_rules:
        if index is None:
            index = build_index(texts, set().union(*map(trigrams_in, queries.values())))
        candidates = find_candidates(index, [queries[rule] for rule in indexed_rules])
        with_block = texts.withColumn("block", doc_block_id(doc_id))
        texts = lookup_join(
            with_block, materialize(candidates, "candidates"), ["block"]
        )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        has_match = F.col("text").rlike(rule.pattern)
        if rule in indexed_rules:
            bitmap = F.col("candidates")[indexed_rules.index(rule)]
            has_match = F.when(bitmap.bitwiseAND(doc_bitmap(doc_id)) != 0, has_match)
        return F.when(has_match, _find_spans(F.col("text"), rule_idx, rule)).otherwise(
            F.expr(_EMPTY_SPANS_SQL)
        )

    def label_span(span: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules]).cast("array<string>")[span["rule"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.concat(
        F.expr(_EMPTY_SPANS_SQL), *(apply_rule(*item) for item in enumerate(rules))
    )
    return texts.select(
        "doc_id", F.transform(F.sort_array(spans), label_span).alias("spans")
    )


def _find_spans(text: Column, rule_idx: int, rule: SecretRule) -> Column:
    """Return the spans that a rule matches.

    No built-in returns all match offsets, so they are cumulative sums of gap and match lengths.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    offset_deltas = F.zip_with(
        F.split(text, pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return F.when(F.length(secret) >= rule.min_length, F.length(span_text))

    def build_span(end: Column, length: Column) -> Column:
        start = end - length
        return F.struct(
            start.alias("start"), F.lit(rule_idx).alias("rule"), end.alias("end")
        )

    ends = running_sums(F.array_compact(offset_deltas))
    lengths = F.zip_with(
        matches, F.regexp_extract_all(text, pattern, rule.group), get_span_length
    )
    return F.filter(
        F.zip_with(ends, lengths, build_span), lambda span: span["start"].isNotNull()
    )
