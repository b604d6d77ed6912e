"""Document quality rules, with failures recorded as a bitmask.

``build_quality_report`` scans the texts once and computes each document's metrics and a bitmask of
failed rules. Once the report is stored, new policies and rule ablations can be evaluated without
rescanning the texts. Only built-in functions are used, and no text is shuffled.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.columns import (
    WORD_PATTERN,
    count_matches,
    indices,
    let,
    text_or_empty,
    extract_words,
)

_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the text metrics. Stored reports rely on ``bit`` never changing."""

    bit: int
    name: str
    fails_when: str

    def __post_init__(self) -> None:
        if not 0 <= self.bit < 63:
            raise ValueError(f"rule {self.name} needs a bit from 0 to 62")


TOO_SHORT = QualityRule(0, "too_short", "n_words < 50")
REPEATED_PHRASES = QualityRule(
    1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"
)
SYMBOL_HEAVY = QualityRule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words")
REPEATED_LINES = QualityRule(3, "repeated_lines", "100 * n_dup_lines > 40 * n_lines")
ODD_WORD_LENGTH = QualityRule(
    4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
EXCESSIVE_UPPERCASE = QualityRule(5, "shouting", "100 * n_capitals > 50 * n_letters")
FEW_LETTERS = QualityRule(6, "few_letters", "100 * n_letters < 75 * word_chars")
UNFINISHED_LINES = QualityRule(
    7, "unfinished_lines", "100 * n_finished_lines < 12 * n_lines"
)
SHORT_LINES = QualityRule(8, "short_lines", "n_words < 4 * n_lines")

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    SYMBOL_HEAVY,
    REPEATED_LINES,
    ODD_WORD_LENGTH,
    EXCESSIVE_UPPERCASE,
    FEW_LETTERS,
    UNFINISHED_LINES,
    SHORT_LINES,
)


def mask_of(rules: Iterable[QualityRule]) -> int:
    """Return the combined bitmask of the given rules."""
    return sum({1 << rule.bit for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerated`` ``warnings``."""

    version: int
    fatal: tuple[QualityRule, ...]
    warnings: tuple[QualityRule, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a Boolean column that is true where the failure bitmask passes this policy."""
        warning_count = F.bit_count(failures.bitwiseAND(mask_of(self.warnings)))
        return (failures.bitwiseAND(mask_of(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=(TOO_SHORT, REPEATED_PHRASES))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        SYMBOL_HEAVY,
        REPEATED_LINES,
        ODD_WORD_LENGTH,
        EXCESSIVE_UPPERCASE,
    ),
    warnings=(FEW_LETTERS, UNFINISHED_LINES, SHORT_LINES),
    tolerated=1,
)


def build_quality_report(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the text metrics and two bitmasks for each row of ``docs``.

    ``evaluated`` is the bitmask of ``rules``, and ``failures`` is the bitmask of those that failed.

    ==================== ========================================================================
    ``n_words``          words
    ``word_chars``       code points in words
    ``n_symbols``        characters among ``#*$%&|<>``
    ``n_dup_lines``      non-blank lines that duplicate an earlier line
    ``n_repeat_words``   words in a three-word window that occurs twice or more in the text
    ``n_lines``          non-blank lines
    ``n_finished_lines`` lines that end with terminal punctuation
    ``n_letters``        letters and combining marks
    ``n_capitals``       upper-case letters
    ==================== ========================================================================

    All metrics are 0 for null or empty text. Rows with null or duplicate ids are preserved.
    """
    if len({rule.bit for rule in rules}) < len(rules):
        raise ValueError("two rules share a bit")
    metrics = docs.select(
        F.col(id_col).alias("doc_id"),
        _compute_text_metrics(text_or_empty(text_col)).alias("measured"),
    ).select("doc_id", "measured.*")
    bits = (
        F.when(F.expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    failures = reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits, F.lit(0).cast("bigint")
    )
    return metrics.withColumns(
        {"evaluated": F.lit(mask_of(rules)).cast("bigint"), "failures": failures}
    )


def apply_policy(
    report: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``policy_version`` and ``kept``. The query fails if a policy rule was not evaluated."""
    passes_policy = policy.keeps(_get_failure_mask(policy))
    return report.withColumns(
        {"policy_version": F.lit(policy.version), "kept": passes_policy}
    )


def ablate(report: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Measure the effect of removing each rule from a policy. An empty report yields no rows.

    ``docs_failed`` counts documents that fail the rule. ``docs_regained`` and ``words_regained``
    count the additional documents and words kept without it. ``always_with`` is the bitwise AND of
    the failing documents' bitmasks, which shows when another rule makes this one redundant.
    """
    counts_by_mask = report.groupBy(_get_failure_mask(policy).alias("failures")).agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("bigint").alias("mask"),
        )
        for rule in (*policy.fatal, *policy.warnings)
    ]
    failures = F.col("failures")
    failed = failures.bitwiseAND(F.col("mask")) != 0
    regained = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(F.bitwise_not("mask"))
    )
    return (
        counts_by_mask.select("*", F.inline(F.array(*rules)))
        .groupBy(F.lit(policy.version).alias("policy_version"), "rule")
        .agg(
            F.sum(F.when(failed, F.col("docs")).otherwise(0)).alias("docs_failed"),
            F.sum(F.when(regained, F.col("docs")).otherwise(0)).alias("docs_regained"),
            F.sum(F.when(regained, F.col("words")).otherwise(0)).alias(
                "words_regained"
            ),
            F.bit_and(F.when(failed, failures)).alias("always_with"),
        )
    )


def _get_failure_mask(policy: QualityPolicy) -> Column:
    required_mask = mask_of((*policy.fatal, *policy.warnings))
    missing_rule_error = F.raise_error(
        f"the ledger lacks a rule of policy {policy.version}"
    )
    all_evaluated = F.col("evaluated").bitwiseAND(required_mask) == required_mask
    return F.when(all_evaluated, F.col("failures")).otherwise(missing_rule_error)


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column, word_chars: Column) -> Column:
        last_chars = F.transform(
            lines, lambda line: F.right(F.btrim(line, F.lit(" \t\r")), F.lit(1))
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(text, r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _find_repeated_words(words),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(
                F.filter(last_chars, lambda char: char.isin(*'.!?"。'))
            ),
            "n_letters": word_chars
            - count_matches(text, r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def compute_from_words(words: Column) -> Column:
        non_blank = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        length = F.length(F.concat_ws("", words))
        return let(
            non_blank,
            lambda lines: let(length, lambda chars: build_metrics(words, lines, chars)),
        )

    return let(extract_words(text), compute_from_words)


def _find_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Candidates are found by sorting packed (hash, position) keys, and only those are compared by text.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos], *(words[pos + n] for n in range(1, _REPEAT_WINDOW))]

    def encode_key(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram_at(pos)), 32).bitwiseOR(pos.cast("bigint"))

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("phrase"), pos.alias("at")
        )

    keys = F.transform(indices(F.size(words) - _REPEAT_WINDOW + 1), encode_key)
    candidates = _filter_to_duplicates(keys, lambda key: F.shiftright(key, 32))
    repeats = _filter_to_duplicates(
        F.transform(candidates, decode_key), lambda ngram: ngram["phrase"]
    )
    covered = F.transform(
        repeats["at"], lambda pos: F.sequence(pos, pos + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_to_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements with a duplicate key. Sorting ``values`` must make equal keys adjacent."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, pos: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_values, pos + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_sorted)
