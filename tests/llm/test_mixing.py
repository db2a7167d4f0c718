import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seatledger.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from seatledger.sources.tables import local_table
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS

DDL = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 1600, "books": 300, None: 100}
ROWS = [
    (doc_id, "word " * (doc_id % 19), source)
    for doc_id, source in enumerate(Counter(SOURCE_SIZES).elements())
]


def collect_source_weights(spark, config: MixtureConfig) -> list:
    sources_df = local_table(
        spark, zip("abc", (9000, 900, 100)), "source string, tokens long"
    )
    return compute_source_weights(sources_df, config).orderBy("source").collect()


def spark_hash(*values) -> np.int64:
    """Reproduce Spark's ``xxhash64`` for strings and NumPy integers."""
    state = 42
    for value in values:
        data = value.encode() if isinstance(value, str) else value.tobytes()
        state = xxhash.xxh64_intdigest(data, state)
    return np.uint64(state).view(np.int64)


def reference_mixture(rows, config: MixtureConfig) -> tuple[float, int, dict]:
    """Return the exponent, corpus token count and progress of each sampled (doc_id, epoch)."""
    sources = defaultdict(dict)
    seed = np.int32(config.seed)
    for doc_id, text, source in rows:
        key = np.int64(doc_id), spark_hash(np.int32(0), source, text)
        sources[source][key] = len(text.encode().split()) + 1
    source_tokens = np.array(
        [sum(doc_tokens.values()) for doc_tokens in sources.values()]
    )

    def weights(exponent: float) -> np.ndarray:
        return source_tokens**exponent / (source_tokens**exponent).sum()

    def entropy(exponent: float) -> float:
        return (
            -weights(exponent)
            @ np.log(weights(exponent))
            / math.log(len(source_tokens))
        )

    target_entropy = max(
        config.target_entropy, entropy(1) + config.gap_closed * (1 - entropy(1))
    )
    exponent, samples = 1.0, {}
    for iteration in range(1, 25):
        candidate = exponent - 0.5**iteration
        epochs = config.budget * (weights(candidate) / weights(1)).max()
        exponent = (
            candidate
            if entropy(candidate) <= target_entropy and epochs <= config.max_epochs
            else exponent
        )
    budgets = np.round(weights(exponent) * source_tokens.sum() * config.budget)
    for (source, doc_tokens), n_tokens, budget in zip(
        sources.items(), source_tokens, budgets
    ):
        cumulative_tokens, n_blocks = 0, math.ceil(n_tokens / config.block_tokens)
        for epoch in np.arange(math.ceil(budget / n_tokens), dtype=np.int32):
            blocks = (spark_hash(seed, key[0], key[1]) % n_blocks for key in doc_tokens)
            block_sort_keys = (
                spark_hash(seed, source, epoch, block) for block in blocks
            )
            doc_sort_keys = (spark_hash(seed, epoch, *key) for key in doc_tokens)
            for *_, key in sorted(zip(block_sort_keys, doc_sort_keys, doc_tokens)):
                samples[int(key[0]), int(epoch)] = (
                    cumulative_tokens + doc_tokens[key] / 2
                ) / budget
                cumulative_tokens += doc_tokens[key]
    return (
        exponent,
        source_tokens.sum(),
        {sample: progress for sample, progress in samples.items() if progress < 1},
    )


@pytest.mark.parametrize("n_sources", [1, 4])
def test_default_config_preserves_balanced_corpus(spark, n_sources):
    rows = [(doc_id, text, str(doc_id % n_sources)) for doc_id, text, _ in ROWS]
    assert (
        sorted(mix_sources(local_table(spark, rows, DDL), annotate=False).collect())
        == rows
    )


def test_oversized_document_is_sampled_in_full_if_midpoint_is_within_budget(spark):
    rows = [(1, "word " * 200_000, "long"), (2, "word " * 100_000, "short")]
    mixed_df = mix_sources(
        local_table(spark, rows, DDL), MixtureConfig(target_entropy=1, max_epochs=1.4)
    )
    assert sorted(mixed_df.select("doc_id", "n_tokens").collect()) == [
        (1, 200_001),
        (2, 100_001),
    ]


def test_exponent_achieves_target_entropy(spark):
    a, b, c = collect_source_weights(
        spark, MixtureConfig(budget=1, target_entropy=0.8, max_epochs=100)
    )
    assert -sum(s.weight * math.log(s.weight, 3) for s in (a, b, c)) == pytest.approx(
        0.8, abs=1e-6
    )
    assert a.weight / b.weight == pytest.approx(10**a.exponent)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    *_, smallest = collect_source_weights(
        spark, MixtureConfig(budget=1, target_entropy=1, max_epochs=4)
    )
    assert smallest.budget == 400


@pytest.mark.parametrize(("target", "exponent"), [(0.1, 1), (1, 0)])
def test_exponent_reaches_bounds_at_extreme_entropy_targets(spark, target, exponent):
    assert (
        collect_source_weights(spark, MixtureConfig(1, target, max_epochs=100))[
            0
        ].exponent
        == exponent
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        MixtureConfig(budget=3, max_epochs=2)


def test_sources_meet_budgets_and_interleave_evenly_regardless_of_partitioning(
    spark, no_broadcasts
):
    config = MixtureConfig(
        budget=1, target_entropy=0.95, max_epochs=3.5, block_tokens=200
    )
    docs_df = local_table(spark, ROWS, DDL)
    sampled_rows = mix_sources(docs_df, config).orderBy("progress", "doc_id").collect()
    total_tokens = sum(len(text.split()) + 1 for _, text, _ in ROWS)
    for source in SOURCE_SIZES:
        source_rows = [row for row in sampled_rows if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_rows[0].weight * total_tokens, abs=10
        )
        first_quarter_tokens = sum(
            row.n_tokens for row in source_rows if row.progress < 0.25
        )
        assert first_quarter_tokens == pytest.approx(
            source_rows[0].weight * total_tokens / 4, abs=10
        )
        counts_by_id = Counter(row.doc_id for row in source_rows)
        counts = [
            counts_by_id[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4

    first_epoch, second_epoch = (
        [r.doc_id for r in sampled_rows if (r.source, r.epoch) == (None, n)]
        for n in (0, 1)
    )
    assert sorted(first_epoch) == sorted(second_epoch) and first_epoch != second_epoch
    repartitioned_rows = (
        mix_sources(docs_df.repartition(5), config)
        .orderBy("progress", "doc_id")
        .collect()
    )
    assert [row.doc_id for row in repartitioned_rows] == [
        row.doc_id for row in sampled_rows
    ]


def test_proportional_mixture_preserves_edge_case_rows(spark):
    rows = [
        (n or None, text, [None, "", "a"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    docs_df = local_table(spark, rows, DDL).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )
    mixed_df = mix_sources(
        docs_df, MixtureConfig(budget=1, target_entropy=0), annotate=False
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(docs_df.collect())


def test_handles_empty_input_and_replaces_existing_weight_column(spark):
    mixed_df = mix_sources(local_table(spark, [], DDL + ", weight string"))
    assert mixed_df.count() == 0
    assert (
        mixed_df.columns
        == "doc_id text source n_tokens exponent weight epoch progress".split()
    )
