"""Document quality rules, with failures recorded as a bitmask.

:func:`compute_quality_metrics` scans the text once, computes its metrics and sets one bit per failed
rule. Once persisted, these metrics are enough to apply a policy (:meth:`QualityPolicy.keeps`), measure
the impact of each rule (:func:`compute_rule_ablations`) and compare policy versions
(:func:`compare_policies`). Only built-in expressions are used, and no text is shuffled.

Null or blank text has no words, gets 0 for every metric and fails ``too_few_words``. There is no
maximum text length. Rows are evaluated independently, so duplicate rows and null ids are preserved.
A value equal to a threshold passes. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.columns import (
    WORD_PATTERN,
    restore_columns,
    evaluate_once,
    alias_to_temp_columns,
    text_or_empty,
    words,
)
from cabstand.operators.frames import explode_variants

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Failure condition per rule. A rule's index is its bit in persisted masks, so append new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "few_letters": "100 * n_letters < 70 * word_chars",
    "short_lines": "n_words < 3 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def __post_init__(self) -> None:
        if unknown := {*self.fatal, *self.minor} - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    def keeps(self, failures: Column | None = None) -> Column:
        """Return whether a failure bitmask passes this policy. Defaults to the ``failures`` column."""
        failures = F.col("failures") if failures is None else failures
        fatal, minor = (
            failures.bitwiseAND(build_rule_mask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal == 0) & (F.bit_count(minor) <= self.tolerated)


BASE_POLICY = QualityPolicy("v1", fatal=("too_few_words", "repeated_phrases"))
# Good documents sometimes fail one minor rule (e.g. due to a list or numeric table), but rarely two.
CURRENT_POLICY = QualityPolicy(
    "v2",
    fatal=(*BASE_POLICY.fatal, "many_symbols"),
    minor=("repeated_lines", "odd_word_length", "few_letters", "short_lines"),
    tolerated=1,
)


def build_rule_mask(rules: Sequence[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return one row per document with ``doc_id``, its quality metrics and the ``failures`` bitmask.

    ``word_chars`` counts the code points in words, and ``n_letters`` the letters among them.
    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    """
    return _evaluate_rules(docs, F.col("doc_id"))


def keep_good(docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns."""
    return (
        _evaluate_rules(docs, *alias_to_temp_columns(docs))
        .filter(policy.keeps())
        .select(*restore_columns(docs))
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures, and the extra documents and words that would pass without the rule.

    ``always_with`` is a bitmask of the rules that fail whenever this one does, which helps identify
    redundant rules. It is null for a rule that never fails.
    """
    failures = F.col("failures")
    per_rule = explode_variants(
        "rule", {name: [F.lit(bit).alias("bit")] for name, bit in RULE_BITS.items()}
    )
    fails_rule = failures.bitwiseAND(F.col("bit")) != 0
    regained = ~policy.keeps() & policy.keeps(failures.bitwiseAND(F.bitwise_not("bit")))
    return (
        _aggregate_by_failure_mask(metrics)
        .select("*", per_rule)
        .groupBy(F.lit(policy.version).alias("policy"), "rule")
        .agg(
            _sum_if(fails_rule, "documents").alias("failed_documents"),
            _sum_if(regained, "documents").alias("regained_documents"),
            _sum_if(regained, "words").alias("regained_words"),
            F.bit_and(F.when(fails_rule, failures)).alias("always_with"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of pass/fail results under two policies."""
    return (
        _aggregate_by_failure_mask(metrics)
        .groupBy(
            old_policy.keeps().alias("kept_before"),
            new_policy.keeps().alias("kept_after"),
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("words").alias("words"),
            F.bit_or("failures").alias("failures_seen"),
        )
    )


def _aggregate_by_failure_mask(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(condition: Column, value_col: str) -> Column:
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def _evaluate_rules(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    # A generator stops the optimizer from inlining the metrics into every expression and filter that uses them.
    metrics = docs.select(
        *passthrough_cols, F.inline(F.array(_text_metrics(text_or_empty())))
    )
    failures = sum(
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    return metrics.withColumn("failures", failures.cast("long"))


def _text_metrics(text: Column) -> Column:
    def compute_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        joined = F.array_join(tokens, "")
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(joined),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(joined, r"[^\p{L}\p{M}]+", "")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        F.struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_counts,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent."""
    n_ngrams = F.size(tokens) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["phrase"].isin(
                *(F.get(ngrams, index + offset)["phrase"] for offset in (-1, 1))
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def get_non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(
                F.get(duplicate_starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            )

        return F.aggregate(
            F.transform(duplicate_starts, get_non_overlapping_length),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    # Distinct hashes imply distinct n-grams, which lets most texts skip the sort.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    all_distinct = F.size(F.array_distinct(hashes)) == n_ngrams
    n_repeated = evaluate_once(
        evaluate_once(
            F.sort_array(F.transform(starts, to_ngram_struct)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return F.when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(n_repeated)
