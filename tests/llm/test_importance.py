import hashlib
import math
import zlib
from collections import Counter

import numpy as np
import pytest

from seatledger.llm.importance import (
    SamplingConfig,
    HashedNgrams,
    rank_by_importance,
    resample,
)
from seatledger.llm.prefix_crc import PrefixCrcs, between
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_sparse_ids,
    overlapping_texts,
    prose,
)
from tests.llm.test_decontamination import reference_tokenize

COLUMNS = ("n_words", "n_features", "weight", "score", "rank")


def reference_ngram_buckets(text, features: HashedNgrams) -> list[int]:
    words = reference_tokenize(text)
    widths = range(1, features.max_words + 1)
    ngrams = (
        words[n : n + width] for width in widths for n in range(len(words) - width + 1)
    )
    return [
        zlib.crc32(" ".join(ngram).encode()) % features.n_buckets for ngram in ngrams
    ]


def brute_force(texts: dict, target: list, config: SamplingConfig) -> dict:
    doc_buckets = {
        doc_id: reference_ngram_buckets(text, config.features)
        for doc_id, text in texts.items()
    }
    corpus_counts = Counter(
        bucket for buckets in doc_buckets.values() for bucket in buckets
    )
    target_counts = Counter(
        bucket
        for text in target
        for bucket in reference_ngram_buckets(text, config.features)
    )
    n_corpus, n_target = (
        counts.total() + config.features.n_buckets
        for counts in (corpus_counts, target_counts)
    )
    rows = {}
    for doc_id, buckets in doc_buckets.items():
        ratios = (
            (target_counts[b] + 1) * n_corpus / ((corpus_counts[b] + 1) * n_target)
            for b in buckets
        )
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios)
        id_hash = int(
            hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()[:8], 16
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows[doc_id] = (
            len(reference_tokenize(texts[doc_id])),
            len(buckets),
            weight,
            weight + gumbel_noise,
        )
    ranked = sorted(
        (-row[3], doc_id) for doc_id, row in rows.items() if row[0] >= config.min_words
    )
    selected = ranked[: len(ranked) * config.percent // 100]
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(selected, 1)}
    return {doc_id: (*row, ranks.get(doc_id)) for doc_id, row in rows.items()}


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 4096, 300_000])
def test_prefix_and_substring_crcs_match_zlib(size):
    rng = np.random.default_rng(size)
    data = rng.integers(256, size=size, dtype=np.uint8)
    starts, ends = np.sort([[0, size], *rng.integers(size + 1, size=(300, 2))]).T
    prefix_crcs = PrefixCrcs(data)
    assert prefix_crcs.up_to(ends).tolist() == [zlib.crc32(data[:end]) for end in ends]
    actual = between(prefix_crcs.up_to(starts), prefix_crcs.up_to(ends), ends - starts)
    assert actual.tolist() == [
        zlib.crc32(data[start:end]) for start, end in zip(starts, ends)
    ]


@pytest.mark.parametrize("features", [HashedNgrams(1), HashedNgrams(4, 257)])
def test_weights_and_ranks_match_brute_force(spark, configure, no_broadcasts, features):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = assign_sparse_ids(
        [*overlapping_texts(), "Mixed, CASE_and;9É", prose(3, 90_000)]
    )
    target = [prose(0, 300), prose(0, 300), *EDGE_CASE_TEXTS]
    config = SamplingConfig(40, 20, 7, features)
    ranked_df = rank_by_importance(
        documents(spark, texts), documents(spark, enumerate(target)), config
    )
    assert collect_by_id(ranked_df, *COLUMNS) == brute_force(texts, target, config)


def test_breaks_score_ties_by_smallest_id(spark):
    texts = dict.fromkeys(range(600), "same")
    config = SamplingConfig(50, min_words=1)
    actual = collect_by_id(
        rank_by_importance(documents(spark, texts), documents(spark, []), config),
        *COLUMNS,
    )
    assert len({row[3] for row in actual.values() if row[4]}) < 300
    assert actual == brute_force(texts, [], config)


def test_resample_selects_target_like_documents_and_preserves_columns(spark):
    texts = {
        n: prose(n, 40) + (" ledger audit" * 5 if n % 10 == 3 else "")
        for n in range(200)
    }
    docs_df = documents(spark, texts)
    sampled_df = resample(docs_df, documents(spark, {0: "ledger audit " * 500}))
    assert sampled_df.columns == docs_df.columns
    assert sorted(collect_by_id(sampled_df, "text")) == list(range(3, 200, 10))


def test_handles_null_ids_duplicate_ids_and_empty_corpus(spark):
    docs_df = documents(spark, [(None, "a b"), (1, "a"), (1, "b c"), (1, "b c")])
    config = SamplingConfig(100, 0)
    actual = collect_by_id(
        rank_by_importance(docs_df, docs_df, config), "n_words", "rank"
    )
    assert actual == {None: (2, None), 1: (2, 1)}
    assert rank_by_importance(documents(spark, []), docs_df).collect() == []


@pytest.mark.parametrize("make", [lambda: SamplingConfig(101), lambda: HashedNgrams(0)])
def test_rejects_invalid_config(make):
    with pytest.raises(ValueError):
        make()
