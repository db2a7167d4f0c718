"""Mix multiple sources to a token budget using temperature-based sampling.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 preserves
the original shares, and 0 makes them uniform. The exponent is found by bisection.

Sampling is deterministic. Each source's documents are hashed into blocks, and each pass over the
source (an *epoch*) reads the blocks in its own shuffled order until the source's budget is reached.
As a result, no document is repeated before all others have been used, and each source meets its
budget to within half a document.

This module uses only DataFrame operations that run in the JVM. No window partition spans all of a
source's documents, and each bisection step collects only a few numbers, never the list of sources.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.llm.frames import Workspace

# Each pass over the sources evaluates all the midpoints of this many bisection steps at once.
_BISECTIONS_PER_PASS = 6
_PASSES = 4
# Split each source's running total into 2 ** _STRIPE_BITS stripes so no task gets all its blocks.
_STRIPE_BITS = 10

_SOURCE_COLUMNS = ("exponent", "weight")


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling targets and limits for a data mixture.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus size. The exponent
    decreases from 1 until the weights' normalised entropy reaches ``target_entropy`` (1 is uniform)
    or a source would be read more than ``max_epochs`` times, whichever comes first.
    ``gap_closed`` raises the target to close at least that fraction of the gap between the corpus's
    entropy and 1, so the setting is comparable across corpora.

    With the defaults, a sufficiently balanced or single-source corpus is returned in full.
    """

    budget: float = 1.0
    target_entropy: float = 0.98
    max_epochs: float = 2.0
    block_tokens: int = 65_536
    seed: int = 0
    gap_closed: float = 0.0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive, and no greater than max_epochs")
        if not (0 <= self.target_entropy <= 1 and 0 <= self.gap_closed <= 1):
            raise ValueError("target_entropy and gap_closed must be from 0 to 1")
        if self.block_tokens < 1:
            raise ValueError("block_tokens must be positive")


def estimate_token_count(text: Column | str = "text") -> Column:
    """Return a cheap token count estimate: the word count plus one end-of-text token."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")) + 1


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
    annotate: bool = True,
    schedule: str | None = None,
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``text``, ``source``), emitting a row each time it is selected.

    ``token_count`` gives each row's size and defaults to ``estimate_token_count``. Every row counts
    as at least one token. All input columns are preserved. With ``annotate``, these are added or
    replaced: ``n_tokens``, ``exponent``, ``weight`` (per source), ``epoch`` (zero-based) and
    ``progress``, the fraction of the source's budget consumed at that row. Sorting by ``progress``
    interleaves the sources so that any prefix matches their weights. If set, ``schedule`` is a new
    directory where that order is written as a Parquet table of ``doc_id``, ``epoch``, ``progress``
    and the number of ``copies``.

    A null source is treated as a separate source, and null text as empty. Texts are never
    truncated: one is included only if its midpoint falls within the budget. Duplicate rows (same
    id, source and text) all count and are sampled together. Empty input returns no rows.
    """
    token_count = F.greatest(
        (estimate_token_count() if token_count is None else token_count).cast("long"),
        F.lit(1),
    )
    join_key = F.struct(
        "doc_id", F.xxhash64(F.col("source").isNull(), "source", "text").alias("hash")
    )
    doc_tokens = docs.select(
        join_key.alias("key"), "source", token_count.alias("tokens")
    )
    with Workspace(docs.sparkSession) as workspace:
        units = workspace.store(
            doc_tokens.groupBy("key", "source").agg(
                F.sum("tokens").alias("tokens"), F.count("*").alias("copies")
            )
        )
        sources = workspace.store(
            units.groupBy("source").agg(F.sum("tokens").alias("tokens"))
        )
        weights = compute_source_weights(sources, config)
        samples = Workspace(docs.sparkSession).store(
            _sample_units(units, weights, config, workspace)
        )
    if schedule is not None:
        schedule_rows = samples.select("key.doc_id", "epoch", "progress", "copies")
        schedule_rows.orderBy("progress", "doc_id").write.parquet(schedule)
    annotation_cols = (
        ["n_tokens", "exponent", "weight", "epoch", "progress"] if annotate else []
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in annotation_cols
    ]
    sampled_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row")).join(
        samples, "key"
    )
    return sampled_docs.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *annotation_cols
    )


def compute_source_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to each source. ``tokens`` must be positive."""
    n_sources, total_tokens, mean_log_tokens = sources.agg(
        F.count("*"),
        F.coalesce(F.sum("tokens"), F.lit(1)),
        F.sum(F.col("tokens") * F.log("tokens")) / F.sum("tokens"),
    ).first()
    share = F.col("tokens") / total_tokens
    exponent = 1.0
    if n_sources > 1:
        entropy = math.log(total_tokens) - mean_log_tokens
        max_entropy = math.log(n_sources)
        target_nats = max(
            config.target_entropy * max_entropy,
            entropy + config.gap_closed * (max_entropy - entropy),
        )
        exponent = _search_exponent(
            sources.select(share.alias("share")), target_nats, config
        )
    weight = F.pow(share, exponent) / (
        sources.agg(F.sum(F.pow(share, exponent))).first()[0] or 1
    )
    budget = F.round(weight * total_tokens * config.budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _search_exponent(
    shares: DataFrame, target_nats: float, config: MixtureConfig
) -> float:
    """Return the smallest exponent within the entropy and epoch limits, or 1 if there is none.

    Both the entropy and the smallest source's epoch count increase as the exponent decreases.
    """
    raw_weight = F.pow("share", "exponent")
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    epochs = config.budget * F.max(raw_weight / F.col("share")) / F.sum(raw_weight)
    within_limits = (entropy <= target_nats + 1e-12) & (epochs <= config.max_epochs)
    best, step, n_points = 1.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        step /= n_points
        exponents = F.transform(
            F.sequence(F.lit(1), F.lit(n_points)), lambda n: best - step * n
        )
        candidates = shares.withColumn("exponent", F.explode(exponents)).filter(
            "exponent >= 0"
        )
        feasible = (
            candidates.groupBy("exponent")
            .agg(within_limits.alias("passes"))
            .filter("passes")
        )
        best = min([best, *(row.exponent for row in feasible.collect())])
    return best


def _sample_units(
    units: DataFrame, weights: DataFrame, config: MixtureConfig, workspace: Workspace
) -> DataFrame:
    """Return one row per sampled unit and epoch, with its ``key`` and the annotation columns."""
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("stream")
    budgets = weights.select(
        source_key, F.col("tokens").alias("supply"), *_SOURCE_COLUMNS, "budget"
    )
    n_blocks = F.ceil(F.col("supply") / config.block_tokens)
    block_assignments = workspace.store(
        units.select(source_key, "key", "tokens", "copies")
        .join(budgets, "stream")
        .withColumn("block", F.pmod(F.xxhash64(F.lit(config.seed), "key"), n_blocks))
    )
    epoch_blocks = workspace.store(_block_visits(block_assignments, config.seed))
    order_cols = [F.xxhash64(F.lit(config.seed), "epoch", "key"), "key"]
    preceding_tokens = F.col("spent") + _preceding_token_count(
        ["stream", "block", "epoch"], order_cols
    )
    return (
        block_assignments.join(epoch_blocks, ["stream", "block"])
        .withColumn(
            "progress", F.try_divide(preceding_tokens + F.col("tokens") / 2, "budget")
        )
        .filter("progress < 1")
        .withColumn("n_tokens", F.expr("tokens div copies"))
        .select("key", "copies", "n_tokens", *_SOURCE_COLUMNS, "epoch", "progress")
    )


def _block_visits(block_assignments: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) within budget, with the preceding token count as ``spent``."""
    last_epoch = (F.ceil(F.col("budget") / F.col("supply")) - 1).cast("int")
    epoch_blocks = (
        block_assignments.filter("budget > 0")
        .groupBy("stream", "block", "supply", "budget")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("rank", F.xxhash64(F.lit(seed), "stream", "epoch", "block"))
        .withColumn("stripe", F.shiftright("rank", 64 - _STRIPE_BITS))
    )
    stripe_keys = ["stream", "epoch", "stripe"]
    stripe_offsets = (
        epoch_blocks.groupBy(stripe_keys)
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            *stripe_keys,
            _preceding_token_count(["stream", "epoch"], ["stripe"]).alias("earlier"),
        )
    )
    offset_in_epoch = F.col("earlier") + _preceding_token_count(
        stripe_keys, ["rank", "block"]
    )
    return (
        epoch_blocks.join(stripe_offsets, stripe_keys)
        .withColumn("spent", F.col("epoch") * F.col("supply") + offset_in_epoch)
        .filter("spent < budget")
        .select("stream", "block", "epoch", "spent")
    )


def _preceding_token_count(
    partition_cols: list[str], order_cols: list[Column | str]
) -> Column:
    return F.sum("tokens").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    ) - F.col("tokens")
