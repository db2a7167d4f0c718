"""Cluster the free-text ``top_task`` survey answers into themes."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.numeric import round_half_away_from_zero
from seatledger.operators.responses import to_monthly_hours
from seatledger.sources.scratch import Scratch

# Initial number of clusters, before merging, when the number of themes is not specified.
MAX_THEMES = 12

# Fallback theme and label for answers that share no words with any other answer.
NO_THEME = -1
NO_THEME_LABEL = "(other)"

# Each power iteration propagates a word's embedding one hop through the co-occurrence graph. Using
# a few more dimensions than themes speeds up convergence.
_POWER_ITERATIONS = 12
_OVERSAMPLING_DIMENSIONS = 6

_WORDS_PER_LABEL = 4


def assign_themes(
    responses: DataFrame, scratch: Scratch, themes: int | None = None, seed: int = 0
) -> DataFrame:
    """Return responses with a non-blank ``top_task``, adding its distinct ``words`` and ``theme``.

    Answers are only a few words long, and two about the same kind of work often share none. They
    are therefore clustered on the top components of word co-occurrence (regularized spectral
    clustering). The components are computed by power iteration on DataFrames, so there is no limit
    on vocabulary size.

    If the number of ``themes`` is not given, starts with ``MAX_THEMES`` clusters and merges them
    while doing so increases the modularity reported by ``summarize_themes``.
    """
    words = F.regexp_extract_all(F.lower("top_task"), F.lit(r"\p{L}{2,}"), 0)
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    answered = responses.filter(F.col("top_task").rlike(r"\S"))
    bag_of_words = F.sort_array(F.array_except(words, stop_words))
    answers = scratch.store(answered.withColumn("words", bag_of_words))
    bag_counts = answers.groupBy(F.xxhash64("words").alias("bag"), "words").count()
    occurrences = scratch.store(
        bag_counts.select("bag", "count", F.explode("words").alias("word"))
    )

    num_clusters = themes or MAX_THEMES
    embedding_cols = [
        f"axis_{i}" for i in range(num_clusters + _OVERSAMPLING_DIMENSIONS)
    ]
    word_embeddings = _embed_words(occurrences, embedding_cols, seed, scratch)
    if word_embeddings is None:
        return answers.withColumn("theme", F.lit(NO_THEME))
    answer_embeddings = scratch.store(
        _embed_answers(occurrences, word_embeddings, embedding_cols).drop("words")
    )
    projection = _project_onto_top_components(
        answer_embeddings, embedding_cols, num_clusters, favour_strong=not themes
    )
    normalized_df = Normalizer(inputCol="topics", outputCol="direction").transform(
        answer_embeddings.withColumn("topics", array_to_vector(projection))
    )
    kmeans = KMeans(
        k=num_clusters, seed=seed, featuresCol="direction", weightCol="count"
    )
    assignments = (
        kmeans.fit(normalized_df).transform(normalized_df).select("bag", "prediction")
    )
    assignments = scratch.store(assignments)
    if not themes:
        cluster_to_theme = F.lit(
            _merge_clusters(occurrences.join(assignments, "bag"), num_clusters)
        )
        assignments = assignments.withColumn(
            "prediction", cluster_to_theme[F.col("prediction")]
        )
    return (
        answers.withColumn("bag", F.xxhash64("words"))
        .join(assignments, "bag", "left")
        .select(
            *answers.columns, F.coalesce("prediction", F.lit(NO_THEME)).alias("theme")
        )
    )


def summarize_themes(themed_responses: DataFrame) -> DataFrame:
    """Return each theme's label (its most frequent words), size and reported time savings.

    ``modularity`` is the probability that two random occurrences of the same word both fall in the
    theme, minus that probability for occurrences of any two words. Its sum over themes measures
    clustering quality: 0 is no better than chance.
    """
    frequency_window = Window.partitionBy("theme").orderBy(F.desc("count"), "word")
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    word_counts = _count_words(
        themed_responses.filter(F.col("theme") != NO_THEME), "theme"
    )
    count = F.col("count")
    total_count = F.sum(F.sum("count")).over(Window.partitionBy())
    modularity = F.sum("together") / total_count - (F.sum(count) / total_count) ** 2
    modularity_df = (
        word_counts.withColumn(
            "together", count / F.sum(count).over(Window.partitionBy("word")) * count
        )
        .groupBy("theme")
        .agg(round_half_away_from_zero(modularity, 4).alias("modularity"))
    )
    labels = (
        word_counts.withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= _WORDS_PER_LABEL)
        .groupBy("theme")
        .agg(F.array_join(ranked_words, ", ").alias("label"))
    )
    minutes = F.col("weekly_minutes_saved_mid")
    theme_stats = themed_responses.groupBy("theme").agg(
        F.count("*").alias("responses"),
        F.count_distinct("user_id").alias("respondents"),
        round_half_away_from_zero(F.avg(minutes), 1).alias(
            "avg_weekly_minutes_reported"
        ),
        round_half_away_from_zero(to_monthly_hours(F.sum(minutes)), 1).alias(
            "implied_monthly_hours"
        ),
    )
    label = F.coalesce("label", F.lit(NO_THEME_LABEL)).alias("label")
    summary = theme_stats.join(labels.join(modularity_df, "theme"), "theme", "left")
    return summary.select("theme", label, *theme_stats.columns[1:], "modularity")


def _merge_clusters(occurrences: DataFrame, num_clusters: int) -> list[int]:
    """Greedily merge cluster pairs by largest modularity gain and return each cluster's theme."""
    cluster_counts = {
        f"in_{n}": F.expr(f"sum(if(prediction = {n}, count, 0))")
        for n in range(num_clusters)
    }
    word_stats = occurrences.groupBy("word").agg(
        (1 / F.sum("count")).alias("rarity"),
        *(value.alias(name) for name, value in cluster_counts.items()),
    )
    affinity = _compute_gram_matrix(word_stats, list(cluster_counts), "rarity")
    affinity /= affinity.sum()
    modularity_matrix = affinity - np.outer(affinity.sum(axis=0), affinity.sum(axis=0))
    themes = np.arange(num_clusters)
    while True:
        themes = np.unique(themes, return_inverse=True)[1]
        membership = np.eye(themes.max() + 1)[themes]
        gains = np.triu(membership.T @ modularity_matrix @ membership, 1)
        if gains.max() <= 0:
            return themes.tolist()
        target_theme, source_theme = np.unravel_index(gains.argmax(), gains.shape)
        themes[themes == source_theme] = target_theme


def _compute_gram_matrix(
    df: DataFrame, columns: list[str], weight_col: str
) -> np.ndarray:
    products = [
        f"sum({weight_col} * {left} * {right})" for left in columns for right in columns
    ]
    return np.reshape(df.selectExpr(*products).first(), (len(columns), len(columns)))


def _count_words(answers: DataFrame, *group_keys: str) -> DataFrame:
    return (
        answers.select(*group_keys, F.explode("words").alias("word"))
        .groupBy(*group_keys, "word")
        .count()
    )


def _embed_words(
    occurrences: DataFrame, embedding_cols: list[str], seed: int, scratch: Scratch
) -> DataFrame | None:
    """Embed recurring words by power iteration from a random initialization.

    Each iteration sets a word's embedding to the mean of its answers' embeddings, damped by the
    average word frequency. Without damping, two answers that share a rare word and have none in
    common with the rest would form a component as strong as a whole theme.
    """
    recurring_words = (
        occurrences.groupBy("word").agg(F.sum("count").alias("uses")).filter("uses > 1")
    )
    damping = recurring_words.agg(F.avg("uses")).first()[0]
    if damping is None:
        return None
    initial_values = {
        name: F.xxhash64(F.lit(f"{seed} {name}"), "word") / 2.0**63
        for name in embedding_cols
    }
    word_embeddings = scratch.store(recurring_words.withColumns(initial_values))
    frequency = F.sum("count")
    damped_means = [
        (F.sum(F.col("count") * F.col(name)) / (frequency + damping)).alias(name)
        for name in embedding_cols
    ]
    for _ in range(_POWER_ITERATIONS):
        exploded_df = _embed_answers(
            occurrences, word_embeddings, embedding_cols
        ).withColumn("word", F.explode("words"))
        word_embeddings = scratch.store(exploded_df.groupBy("word").agg(*damped_means))
    return word_embeddings


def _embed_answers(
    occurrences: DataFrame, word_embeddings: DataFrame, embedding_cols: list[str]
) -> DataFrame:
    """Return each distinct answer's recurring words and the mean of their embeddings."""
    by_bag = occurrences.join(word_embeddings, "word").groupBy("bag", "count")
    return by_bag.agg(
        F.collect_list("word").alias("words"),
        *(F.avg(name).alias(name) for name in embedding_cols),
    )


def _project_onto_top_components(
    embeddings: DataFrame,
    embedding_cols: list[str],
    num_components: int,
    favour_strong: bool,
) -> Column:
    """Build an array column that projects each embedding onto the top components.

    Components are whitened to equal scale. With ``favour_strong``, they are instead weighted as if
    by two power iterations, which emphasizes the dominant ones.
    """
    eigenvectors, eigenvalues, _ = np.linalg.svd(
        _compute_gram_matrix(embeddings, embedding_cols, "count")
    )
    top_indices = np.flatnonzero(eigenvalues[:num_components] > 1e-12 * eigenvalues[0])
    scales = eigenvalues[top_indices] ** (favour_strong / _POWER_ITERATIONS - 0.5)
    projection_exprs = (
        " + ".join(
            f"{weight!r}D * {name}" for weight, name in zip(weights, embedding_cols)
        )
        for weights in (eigenvectors[:, top_indices] * scales).T.tolist()
    )
    return F.array(*map(F.expr, projection_exprs))
