import hashlib
import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm import ntt
from seatledger.llm.periodic_runs import (
    RepetitionConfig,
    collapse_runs,
    find_periodic_runs,
)
from seatledger.llm.reports import periodic_run_report
from seatledger.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_sparse_ids,
    prose,
)


def brute_force(
    words: list, config: RepetitionConfig = RepetitionConfig()
) -> list[tuple]:
    """Find periodic runs by checking every period at every position, smallest period first."""
    runs = {}
    for period in range(1, len(words) // config.min_periods + 1):
        start = 0
        min_length = max(config.min_words, config.min_periods * period)
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= min_length:
                runs.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: (r[0], r[2])
    )


def expected_report(words: list[bytes]) -> tuple:
    runs = brute_force(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    runs_csv = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    ).encode()
    collapsed_text = b" ".join(word for i, word in enumerate(words) if i not in dropped)
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(hashlib.sha256(text).hexdigest() for text in (runs_csv, collapsed_text)),
    )


def actual_runs(
    texts: list[list], config: RepetitionConfig = RepetitionConfig()
) -> list[tuple]:
    column = pa.array([" ".join(map(str, words)) for words in texts], pa.string())
    return list(map(tuple, config.runs(Texts.of(column).words()).T.tolist()))


def make_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = make_nested_repeats(rng, depth - 1) + make_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 6)[: rng.randint(len(unit), 6 * len(unit))]


@pytest.mark.parametrize("size", [1, 2, 16, 256])
@pytest.mark.parametrize("prime", list(ntt._PRIMES))
def test_ntt_computes_exact_squared_differences(size, prime):
    values = np.random.default_rng(size).integers(2**31, size=(3, 3 * size))
    blocks = values[:, :size]
    windows = values[:, size:]
    expected = [
        [
            ((block - window[i : i + size]).astype(object) ** 2).sum() % prime
            for i in range(size)
        ]
        for block, window in zip(blocks, windows)
    ]
    assert ntt.squared_differences(blocks, windows, prime).tolist() == expected


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime = next(iter(ntt._PRIMES))
    matches = ntt.occurrences(np.array([[0], [prime]]), np.array([[prime, 0]] * 2))
    assert matches.tolist() == [[False], [True]]


PIECES = st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 45))
WORDS = st.lists(PIECES, max_size=6).map(
    lambda ps: [w for unit, n in ps for w in (unit * n)[:n]]
)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(WORDS, max_size=4),
    st.builds(RepetitionConfig, st.integers(0, 12), st.integers(4, 6)),
)
def test_runs_match_brute_force_and_respect_text_boundaries(texts, config):
    expected, offset = [], 0
    for words in texts:
        expected += [
            (offset + start, *rest) for start, *rest in brute_force(words, config)
        ]
        offset += len(words)
    assert actual_runs(texts, config) == expected


@pytest.mark.parametrize("seed", range(30))
def test_nested_runs_match_brute_force(seed):
    words = make_nested_repeats(random.Random(seed), 4)
    assert actual_runs([words]) == brute_force(words)


@pytest.mark.parametrize("period", [2, 3, 4, 7, 8, 9, 15, 16, 17, 31, 32])
def test_detects_exactly_four_periods_at_every_alignment(period):
    for offset in range(2 * period):
        words = [*range(-offset, 0), *list(range(period)) * 4]
        assert actual_runs([words, words[:-1]]) == [(offset, 4 * period, period)]


def test_very_long_repetitive_texts():
    assert actual_runs([["a"] * 200_000]) == [(0, 200_000, 1)]
    inner_runs = [(30_001 * i, 30_000, 1) for i in range(5)]
    assert actual_runs([(["a"] * 30_000 + ["b"]) * 5]) == sorted(
        [*inner_runs, (0, 150_005, 30_001)]
    )


def test_report_matches_brute_force(spark):
    repetitive_texts = [
        " \t".join(make_nested_repeats(random.Random(seed), 3)) for seed in range(40)
    ]
    tied_runs_text = "\n" + "a " * 8 + "x y " * 4
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            *repetitive_texts,
            tied_runs_text,
            prose(1, 900),
            f"{prose(2, 300)}\n" * 5,
        ]
        * 2
    )
    report = periodic_run_report(documents(spark, texts))
    expected = {
        doc_id: expected_report((text or "").encode().split())
        for doc_id, text in texts.items()
    }
    assert collect_by_id(report, *report.columns[1:]) == expected


def test_collapse_runs_preserves_whitespace_rows_and_columns(spark):
    repetitive_text = "Title\n\n" + "buy now\t" * 5 + "end \n"
    docs = documents(
        spark, [(1, repetitive_text), (1, repetitive_text), (None, None), (2, " a  b ")]
    )
    collapsed_df = collapse_runs(docs).orderBy("doc_id")
    assert collapsed_df.columns == docs.columns
    expected_text = "Title\n\nbuy now\tend \n"
    assert [row.text for row in collapsed_df.collect()] == [
        None,
        expected_text,
        expected_text,
        " a  b ",
    ]
    actual = find_periodic_runs(docs).orderBy("doc_id").collect()
    assert actual[:3] == [
        (None, 0, [], 0, ""),
        *[(1, 12, [(1, 10, 2)], 8, expected_text)] * 2,
    ]


def test_handles_empty_table_and_rejects_too_few_periods(spark):
    assert periodic_run_report(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        RepetitionConfig(min_periods=3)
