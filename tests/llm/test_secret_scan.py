"""Tests for the indexed secret scan against Python regex matching. All credentials are fake."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.rows import sha256
from txnlake.llm.queries import secret_findings
from txnlake.llm.secret_scan import BASE_RULES, RULES, SecretRule, scan_secrets
from txnlake.llm.trigram_index import build_index, find_candidates
from txnlake.llm.trigram_query import MATCH_ALL, Query, build_trigram_query, trigrams_in

FAKE_SECRETS = [
    'PassWord" := not-a-secret',
    "API_KEY = 'made/up+for.the=test'",
    "token: secret: madeupmadeupmadeup",
    "passwd=elevenchars",
    "apikey:twelve_chars",
    "AKIA" + "X" * 13,
    "AKIA" + "X" * 14,
    "0" * 15,
    "ab" * 8,
    "ghp_" + "x" * 36,
    "xoxb-" + "made-up-" * 3,
    "AIza" + "x" * 35,
    ".".join(["eyJ" + "x" * 9] * 3),
    "Bearer " + "x" * 24,
    "db://ada:made-up@example.invalid",
    "-----BEGIN MADE UP PRIVATE KEY-----\nxxxx\n-----END",
]

_PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "Bca", "a", "b", "[ab]", "[^a]", ".", r"\b", "(?=ab)", "(?!abc)"]
    ),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{0}"])
    ),
    max_leaves=6,
)


def _matches_query(query: Query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        _matches_query(term, text) for term in query.terms
    )


def _reference_spans(text: str | None) -> list[tuple]:
    span_groups = {rule: 0 if rule.kind == "assign" else rule.group for rule in RULES}
    spans = (
        (
            match.start(span_groups[rule]),
            rule_idx,
            rule.kind,
            match.end(span_groups[rule]),
        )
        for rule_idx, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@settings(max_examples=500, deadline=None, database=None)
@given(
    _PATTERNS,
    st.lists(st.sampled_from(["abc", "bCa", "a", "b", " "]), max_size=5).map("".join),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert _matches_query(build_trigram_query(pattern), text) or not re.search(
        pattern, text, re.IGNORECASE
    )


def test_only_rules_with_required_trigrams_use_index():
    assign_query, access_query, _ = (
        build_trigram_query(rule.pattern) for rule in BASE_RULES
    )
    assert trigrams_in(access_query) == {"aki", "kia"}
    assert _matches_query(assign_query, "APIKEY:") and not _matches_query(
        assign_query, "pass the key:"
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        build_trigram_query(r"\p{L}abc")
        == build_trigram_query("[a[b]]cde")
        == MATCH_ALL
    )


def test_spans_match_full_scan(spark, no_broadcasts):
    rng = random.Random(7)
    random_texts = [
        "".join(rng.choices([*FAKE_SECRETS, *[" ", " 😀é ", "\n"] * 6], k=8))
        for _ in range(300)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *FAKE_SECRETS,
                *random_texts,
                f"😀 {FAKE_SECRETS[4]} " * 3000,
            ],
            start=-70,
        )
    ]
    rows += [(None, FAKE_SECRETS[1]), (5, FAKE_SECRETS[6]), rows[11]]
    results = scan_secrets(create_documents_df(spark, rows)).collect()
    expected = [(doc_id, _reference_spans(text)) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, [*map(tuple, row.spans)]) for row in results], expected
    )
    assert {span.kind for row in results for span in row.spans} == {
        rule.kind for rule in RULES
    }


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    texts = [
        "😀 apikey:twelve_chars",
        "passwd=elevenchars",
        f"Token = '{'ab' * 8}' {FAKE_SECRETS[6]}",
    ]
    create_documents_df(spark, [*enumerate(texts)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    single_span = "assign:2:21"
    nested_spans = "assign:0:25,hex:9:25,access:27:45"
    expected = [
        (0, 1, 0, 0, sha256(single_span), single_span),
        (1, 0, 0, 0, sha256(""), ""),
        (2, 1, 1, 1, sha256(nested_spans), nested_spans),
    ]
    assert_same_rows(secret_findings(spark, str(tmp_path)), expected)


def test_scan_verifies_only_candidates_from_prebuilt_index(spark):
    docs_df = create_documents_df(
        spark,
        [(1, FAKE_SECRETS[6]), (2, "aki"), (64, "KIA aki"), (200, FAKE_SECRETS[6])],
    )
    index = build_index(docs_df.filter("doc_id < 200"))
    assert_same_rows(
        find_candidates(index, [build_trigram_query("AKIA")]), [(0, [2]), (1, [1])]
    )
    results = scan_secrets(docs_df, index=index).collect()
    assert [row.doc_id for row in results if row.spans] == [1]


def test_empty_input_or_rule_set_produces_no_findings(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []
    assert scan_secrets(
        create_documents_df(spark, [(1, FAKE_SECRETS[6])]), rules=()
    ).collect() == [(1, [])]


def test_index_preserves_unicode_case_folding_matches(spark):
    docs_df = create_documents_df(
        spark, [(1, "\N{LATIN SMALL LETTER LONG S}ecret=abc")]
    )
    result = scan_secrets(docs_df, [SecretRule("folded", "(?iu)secret=[a-z]+")]).first()
    assert result.spans == [("folded", 0, 10)]
