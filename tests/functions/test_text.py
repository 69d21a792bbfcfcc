import re

import pytest
from pyspark.sql import functions as F

from cabstand.functions.text import json_object, matches_pattern, quoted, sql_string
from cabstand.operators.frames import create_small_dataframe

NAMES = [
    "",
    "a",
    "aa",
    "a_a",
    "aXa",
    "A_a",
    "a_a\n",
    "a\n_a",
    "a%a",
    "a\\a",
    "a_é.a",
    "a_b_a",
]


@pytest.mark.parametrize(
    "pattern", ["a*a", "a_*", "*", "a", "a_a", "a*_*a", "*%*", "*\\*", "a_*.a"]
)
def test_matches_pattern_treats_only_asterisk_as_wildcard(spark, pattern):
    names_df = create_small_dataframe(spark, zip(NAMES), "name string")
    actual = [
        name
        for (name,) in names_df.filter(
            matches_pattern(F.col("name"), pattern)
        ).collect()
    ]
    regex = ".*".join(map(re.escape, pattern.split("*")))
    assert actual == [name for name in NAMES if re.fullmatch(regex, name, re.DOTALL)]


def test_json_object_parses_only_fully_valid_json(spark):
    # Synthetic inputs, some of them deliberately malformed.
    expected = {
        '{"state": "ok", "rows": 3}': ("ok", 3),
        ' {"rows": 3} ': (None, 3),
        '{"rows": "3", "state": "ok"}': ("ok", None),
        '{"rows": 3.5, "state": "ok"}': ("ok", None),
        '{"inner": {"state": "ok"}}': (None, None),
        '{"state": "ok", "rows": 3': (None, None),
        '{"state": "ok"} and more': (None, None),
        '{"state": "ok"},"x":1': (None, None),
        '{"state": "ok"}],[1': (None, None),
        "{'state': 'ok'}": (None, None),
        '[{"state": "ok"}]': (None, None),
        None: (None, None),
    }
    parsed_df = create_small_dataframe(spark, zip(expected), "text string").withColumn(
        "fields", json_object(F.col("text"), "state string, rows bigint")
    )
    assert {
        text: tuple(fields)
        for text, *fields in parsed_df.select("text", "fields.*").collect()
    } == expected


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    text = "it's a `back\\slash`. Really"
    assert spark.sql(
        f"SELECT {sql_string(text)} AS {quoted(text)}"
    ).first().asDict() == {text: text}
