import pytest
from pyspark.sql import functions as F

from cabstand.operators.frames import create_small_dataframe
from cabstand.operators.rules import (
    DROP,
    WARN,
    Rule,
    ObservedBatch,
    apply_drop_rules,
    failed_rule_names,
    build_rule_report,
)
from tests.comparing import assert_same_rows

RULES = (
    Rule("positive", "n > 0", DROP),
    Rule("small", "n < 10", DROP),
    Rule("even", "n % 2 = 0", WARN),
)


@pytest.fixture
def numbers(spark):
    return create_small_dataframe(spark, zip([None, -1, 2, 3, 10]), "n int")


def test_only_drop_rules_remove_rows_and_null_fails(numbers):
    assert [row.n for row in apply_drop_rules(numbers, RULES).collect()] == [2, 3]


def test_report_evaluates_every_rule_on_all_rows(numbers):
    assert [tuple(row) for row in build_rule_report(numbers, RULES).collect()] == [
        ("positive", "drop", 3, 2, 40.0, 3),
        ("small", "drop", 3, 2, 40.0, 3),
        ("even", "warn", 2, 3, 60.0, 3),
    ]


def test_failed_rule_names_preserve_rule_order(numbers):
    failures = dict(
        numbers.select("n", F.array_join(failed_rule_names(RULES), ",")).collect()
    )
    assert failures == {
        None: "positive,small,even",
        -1: "positive,even",
        2: "",
        3: "even",
        10: "small",
    }


def test_observed_batch_report_matches_rule_report(numbers):
    observed_batch = ObservedBatch(numbers, RULES)
    assert len(observed_batch.rows.collect()) == 2
    assert_same_rows(observed_batch.report(), build_rule_report(numbers, RULES))


def test_rejects_unknown_actions_and_duplicate_rule_names(numbers):
    with pytest.raises(ValueError, match="unknown action"):
        Rule("positive", "n > 0", "ignore")
    with pytest.raises(ValueError, match="unique"):
        build_rule_report(numbers, RULES * 2)
