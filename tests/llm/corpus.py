"""Small synthetic corpora for tests. No text is taken from a real document."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.operators.frames import create_small_dataframe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row key size words site lines kept failures n_words fingerprint root content copies copy shard slot place
    range rank edition spans score n_tokens token_ids host path rule verdict entry boilerplate weight target
    _value_0 _aside_0 _place odd.name
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: object, n_words: int) -> str:
    """Generate deterministic synthetic text with 20 words per line."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne su ta ré ñu zo vi pa do".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 20]) for start in range(0, n_words, 20)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Three SHORT words",
    "  padded\t\twith\r\nall\x0bsorts\x0cof   white space  \n\n",
    "no break em\u0085next\x1cfile\x00nul are parts of words",
    "ÉCOLE İstanbul ΟΔΟΣ straße 日本語のテキスト 👩‍👩‍👧 é #$% <b>&amp;</b> 12,5",
    "again and " * 40,
    "same line\n" * 12,
    "x" * 3000,
    prose("twice", 60),
    prose("twice", 60),
    prose("long", 30_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from (doc_id, text[, source]) tuples."""
    full_rows = [
        (doc_id, text, None, (*rest, "web")[0], text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return create_small_dataframe(spark, full_rows, COLUMNS)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with negative and positive IDs, then duplicate rows, a duplicate ID and null IDs."""
    rows = [
        (7 * i - 20, text, ("web", None, "")[i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    null_id_rows = [
        (None, prose("twice", 60), "web"),
        (None, prose("nameless", 30), None),
        (None, None, None),
    ]
    return [
        *rows,
        rows[0],
        rows[-3],
        (rows[-3][0], prose("same id", 40), "web"),
        *null_id_rows,
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
