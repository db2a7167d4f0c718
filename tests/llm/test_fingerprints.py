import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatledger.llm.fingerprints import (
    corpus_fingerprint,
    edited,
    fingerprint,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_sparse_ids,
    prose,
)


def split_mix(value: int) -> int:
    value %= 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def word_hash(word: bytes) -> int:
    offsets = range(0, len(word), 8)
    hashes = {
        offset: split_mix(int.from_bytes(word[offset : offset + 8], "little"))
        for offset in offsets
    }
    total = sum(
        split_mix(chunk_hash + offset) if offset else chunk_hash
        for offset, chunk_hash in hashes.items()
    )
    return split_mix(total + len(word))


def reference_fingerprint(text) -> bytes:
    total = np.zeros(224, np.int64)
    for paragraph in filter(None, (text or "").encode().split(b"\n")):
        total[:32] += np.frombuffer(hashlib.shake_128(paragraph).digest(128), "<u4")
        word_hashes = [*map(word_hash, paragraph.split()), 0, 0]
        for shingle_hash, *next_hashes in zip(
            word_hashes, word_hashes[1:], word_hashes[2:]
        ):
            for next_hash in next_hashes:
                shingle_hash = split_mix(shingle_hash * 0x9E3779B97F4A7C15 + next_hash)
            total[32 + (shingle_hash >> 32) % 192] += 1 if shingle_hash % 2 else -1
    return (total % 2**32).astype("<u4").tobytes()


def lines(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def collect_fingerprints(spark, texts) -> dict:
    return collect_by_id(
        documents(spark, texts).withColumn("print", fingerprint("text")), "print"
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = assign_sparse_ids(
        [
            *EDGE_CASE_TEXTS,
            prose(0, 100_000),
            lines(0, 9000),
            prose(1, 50),
            prose(1, 50),
        ]
    )
    assert collect_fingerprints(spark, texts) == {
        n: reference_fingerprint(text) for n, text in texts.items()
    }


def test_fingerprint_depends_on_paragraph_counts_but_not_order(spark):
    actual = collect_fingerprints(
        spark, {1: "a\nb\nb", 2: "b\n\na\nb\n", 3: "a\nb", None: "a\na\nb"}
    )
    assert actual[1] == actual[2] and len({actual[1], actual[3], actual[None]}) == 3


def test_highly_repeated_line_contributes_to_fingerprint(spark):
    texts = {n: "head\n" + "the same line\n" * n for n in (0, 100, 40_000, 2**16)}
    assert len(set(collect_fingerprints(spark, texts).values())) == len(texts)
    similarity = fingerprint_similarity(
        fingerprint("text"), fingerprint(F.lit(texts[100]))
    )
    actual = collect_by_id(
        documents(spark, texts).withColumn("alike", similarity), "alike"
    )
    assert actual == pytest.approx({0: 0, 100: 1, 40_000: 1, 2**16: 1}, abs=0.05)


def test_incremental_update_matches_full_recompute(spark):
    updated_fingerprint = edited(
        fingerprint("text"), F.lit(lines(50, 60)), F.lit(lines(0, 20))
    )
    actual = documents(spark, {1: lines(0, 50)}).select(updated_fingerprint).first()[0]
    assert actual == reference_fingerprint(lines(20, 60))


@pytest.mark.parametrize("length", [8, 4000])
def test_similarity_tracks_paragraph_overlap_at_any_length(spark, length):
    texts = {n: lines(n * length // 4, n * length // 4 + length) for n in range(5)} | {
        9: None
    }
    similarity = fingerprint_similarity(
        fingerprint("text"), fingerprint(F.lit(texts[0]))
    )
    actual = collect_by_id(
        documents(spark, texts).withColumn("alike", similarity), "alike"
    )
    assert (actual.pop(0), actual.pop(9)) == (1, 0)
    assert actual == pytest.approx({1: 0.75, 2: 0.5, 3: 0.25, 4: 0}, abs=0.2)


@pytest.mark.parametrize("length", [40, 20_000])
def test_similarity_tracks_edits_within_single_paragraph(spark, length):
    original_words = prose(1, length).split()
    replacement_words = prose(2, length).split()
    cutoffs = {n: length - n * length // 4 for n in range(5)}
    texts = {
        n: " ".join(original_words[:cutoff] + replacement_words[cutoff:])
        for n, cutoff in cutoffs.items()
    }
    similarity = fingerprint_similarity(
        fingerprint("text"), fingerprint(F.lit(texts[0]))
    )
    actual = collect_by_id(
        documents(spark, texts).withColumn("alike", similarity), "alike"
    )
    assert actual == pytest.approx({0: 1, 1: 0.75, 2: 0.5, 3: 0.25, 4: 0}, abs=0.2)


def test_corpus_fingerprint_matches_concatenated_text(spark):
    rows = [(1, lines(0, 30)), (1, lines(0, 30)), (2, None), (3, lines(30, 90))]
    corpus_text = "\n".join(text for _, text in rows if text)
    assert corpus_fingerprint(documents(spark, rows)) == reference_fingerprint(
        corpus_text
    )
    assert corpus_fingerprint(documents(spark, [])) == bytes(896)
    assert collect_fingerprints(spark, []) == {}
