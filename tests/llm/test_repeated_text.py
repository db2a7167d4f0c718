"""Tests for byte-level and word-level substring deduplication against brute-force references."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatledger.llm import repeats, suffix_dedup
from seatledger.llm.arrays import sliding_uint64
from seatledger.llm.spans import Spans
from seatledger.llm.substring_dedup import difference_cover, remove_repeated_words
from seatledger.llm.suffix_dedup import group_equal_suffixes, remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_id,
    documents,
    assign_sparse_ids,
    overlapping_texts,
    prose,
)


def removed_flags(sequences: dict, width: int, own_repeats: bool) -> dict:
    seen, flags = {}, {}
    for doc_id, items in sorted(sequences.items()):
        flags[doc_id] = [False] * len(items)
        for start in range(len(items) - width + 1):
            first_seen = seen.setdefault(items[start : start + width], (doc_id, start))
            if first_seen[0] < doc_id or (own_repeats and first_seen[1] < start):
                flags[doc_id][start : start + width] = [True] * width
    return flags


def runs(flags: list[bool]) -> list[tuple[int, int]]:
    groups = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in groups]


def expected_bytes(texts: dict, width: int) -> dict:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            len(flags),
            runs(flags),
            bytes(byte for byte, removed in zip(encoded[doc_id], flags) if not removed),
        )
        for doc_id, flags in removed_flags(encoded, width, own_repeats=False).items()
    }


def expected_words(texts: dict, width: int) -> dict:
    words = {
        doc_id: tuple((text or "").encode().split()) for doc_id, text in texts.items()
    }
    expected = {}
    for doc_id, flags in removed_flags(words, width, own_repeats=True).items():
        retained = b" ".join(
            word for word, removed in zip(words[doc_id], flags) if not removed
        )
        expected[doc_id] = (len(flags), sum(flags), runs(flags), retained.decode())
    return expected


def actual_bytes(docs, width: int = 50) -> dict:
    return collect_by_id(
        remove_repeated_bytes(docs, width), "n_bytes", "removed", "kept"
    )


def actual_words(docs, *args) -> dict:
    result = remove_repeated_words(docs, *args)
    return collect_by_id(result, "n_words", "n_removed", "removed", "text")


@pytest.mark.parametrize("width", [5, 50, 300])
def test_byte_dedup_matches_brute_force(spark, width):
    texts = assign_sparse_ids(overlapping_texts())
    assert actual_bytes(documents(spark, texts), width) == expected_bytes(texts, width)


@pytest.mark.parametrize(("width", "period"), [(20, None), (20, 20), (5, 4), (1, None)])
def test_word_dedup_matches_brute_force(spark, width, period):
    texts = assign_sparse_ids(overlapping_texts(1))
    assert actual_words(documents(spark, texts), width, period) == expected_words(
        texts, width
    )


def test_text_longer_than_chunk_size_is_fully_processed(spark):
    long_text = prose(7, 90_000)
    texts = {
        1: long_text[-400:] + " " + long_text[65_400:65_700],
        2: long_text,
        3: long_text[300_000:300_900],
    }
    assert actual_bytes(documents(spark, texts)) == expected_bytes(texts, 50)
    assert actual_words(documents(spark, texts)) == expected_words(texts, 20)


def test_hot_anchors_and_multiple_passes_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT_SAMPLE", 1.0)
    monkeypatch.setattr(repeats, "BUFFER_BYTES", 600)
    monkeypatch.setattr(repeats, "BUCKETS_PER_TASK", 1000)
    monkeypatch.setattr(repeats, "MAX_FAN_OUT", 12)
    line = "a line that very many documents share"
    texts_with_line = (
        f"{prose(i % 40, 12)} {line} {prose(100 + i % 50, 12)}" for i in range(90)
    )
    texts = assign_sparse_ids([*texts_with_line, *overlapping_texts(2)])
    docs = documents(spark, texts)
    assert len(suffix_dedup._find_hot_anchors(docs, suffix_dedup._SuffixSearch(50))) > 0
    assert actual_bytes(docs) == expected_bytes(texts, 50)
    assert actual_words(docs) == expected_words(texts, 20)


def test_handles_null_ids_duplicate_ids_and_empty_tables(spark):
    text = prose(3, 40)
    docs = documents(spark, [(1, text), (1, text), (2, None), (2, text), (None, text)])
    normalized = " ".join(text.split())
    assert collect_by_id(remove_repeated_words(docs), "text") == {
        1: normalized,
        2: "",
        None: normalized,
    }
    retained = collect_by_id(remove_repeated_bytes(docs), "kept")
    assert retained == {1: text.encode(), 2: b"", None: text.encode()}
    assert (
        actual_bytes(documents(spark, [])) == actual_words(documents(spark, [])) == {}
    )


def simulate_shuffle(search, texts: dict, n_buckets: int = 3) -> Spans:
    """Run the map and reduce sides of the shuffle in-process, with one map task per document."""
    rows = pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
    map_tasks = (
        repeats._partition_documents(search, n_buckets, 1, iter([rows[i : i + 1]]))
        for i in range(len(rows))
    )
    map_output = [batch for task in map_tasks for batch in task]
    if not map_output:
        return Spans.joined([])
    sorted_batches = pa.Table.from_batches(map_output).sort_by("bucket").to_batches()
    reduce_output = repeats._reduce_buckets(search, iter(sorted_batches))
    return Spans.joined(
        [Spans(*map(np.array, batch.columns)) for batch in reduce_output]
    ).merged()


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab\x00é", max_size=90), min_size=1, max_size=6),
    st.integers(1, 40),
)
def test_suffix_search_matches_brute_force_with_small_buffers(texts, depth):
    texts = dict(enumerate([*texts, "".join(texts)]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repeats, "BUFFER_BYTES", 200)
        actual = simulate_shuffle(suffix_dedup._SuffixSearch(depth), texts)
    expected = expected_bytes(texts, depth)
    assert list(zip(*actual)) == [
        (doc_id, *run) for doc_id in texts for run in expected[doc_id][1]
    ]


def test_map_task_deduplicates_passages_before_shuffle():
    def count_shuffle_bytes(n_copies: int) -> int:
        rows = pa.record_batch(
            {"doc_id": range(n_copies), "text": [prose(0, 200)] * n_copies}
        )
        map_output = repeats._partition_documents(
            suffix_dedup._SuffixSearch(50), 4, 1, iter([rows])
        )
        return sum(batch["contents"].nbytes for batch in map_output)

    assert count_shuffle_bytes(500) < 1.5 * count_shuffle_bytes(1)


def test_radix_sort_compares_bytes_when_all_leading_digits_collide():
    data = np.frombuffer(b"abracadabra-abracadabra-abracadabrx", np.uint8)
    suffixes = np.arange(len(data) - 10)
    members, is_group_start = group_equal_suffixes(
        sliding_uint64(data), suffixes, np.zeros_like(suffixes), 11
    )
    groups = {
        tuple(sorted(group))
        for group in np.split(members, np.flatnonzero(is_group_start)[1:])
    }
    assert groups == {(start, start + 12) for start in range(12)}


@pytest.mark.parametrize("period", [*range(1, 40), 64, 133])
def test_difference_cover_is_complete_and_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1
