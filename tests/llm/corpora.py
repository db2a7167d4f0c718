"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatledger.sources.tables import local_table

SYLLABLES = "ka lo mi ren tu sa vel or ni po qué ßa 雪 da".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "a\x00b c\u00a0d İ 😀",
    "x" * 5000,
    "ab " * 3000,
]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """
    count row key bounds bucket label weight score tokens group term position spans original half
""".split()


def prose(seed: int, n_words: int) -> str:
    """Generate multiline text with Zipf-like word lengths. Different seeds share no long n-gram."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 3, 4))))
        for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 15 + "\n") for word in words).rstrip()


def with_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def overlapping_texts(seed: int = 0) -> list[str | None]:
    """Generate texts sharing spans of varying length and offset, plus duplicates and edge cases."""
    rng = random.Random(seed)
    shared_words = prose(seed, 300).split()
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(shared_words * 2)]
    for i in range(60):
        start = rng.randrange(250)
        shared_span = " ".join(shared_words[start : start + rng.randrange(3, 50)])
        texts.append(
            f"{prose(1000 + i, rng.randrange(30))} {shared_span} {prose(2000 + i, 9)}"
        )
    texts += texts[-3:] * 4
    rng.shuffle(texts)
    return texts


def assign_sparse_ids(texts) -> dict[int, str | None]:
    """Assign widely spaced ids to the texts, including negative ids."""
    return {(i - 5) * 10**15 + i: text for i, text in enumerate(texts)}


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from a dict or (id, text) pairs.

    Adds extra columns whose names collide with the operators' internal columns.
    """
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    df = local_table(spark, rows, "doc_id long, text string").repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def collect_by_id(result: DataFrame, *columns: str) -> dict:
    rows = result.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows), "an id is repeated"
    return values_by_id
