import random
import re
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest

from seatledger.llm.decontamination import measure_contamination, drop_contaminated
from seatledger.llm.frames import Workspace
from seatledger.llm.postings import PositionalIndex, extract_terms
from seatledger.sources.tables import local_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    assign_sparse_ids,
    overlapping_texts,
    prose,
)


def reference_tokenize(text) -> tuple:
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def brute_force(text, items) -> tuple:
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, reference_tokenize(item)) for item_id, item in items
    ):
        width = min(len(item), 13)
        ngrams = {item[n : n + width] for n in range(len(item) - width + 1) if item}
        for start in (n for n in range(len(words)) if words[n : n + width] in ngrams):
            hit_positions.update(range(start, start + width))
            matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def benchmark(spark, items):
    return local_table(spark, items, "item_id long, text string")


SHARED_WORDS = prose(0, 300).split()
BENCHMARK_ROWS = [
    (9, " ".join(SHARED_WORDS[:60])),
    (10, ", ".join(SHARED_WORDS[40:120]).title()),
    (10, " ".join(SHARED_WORDS[200:213])),
    *[(11, " ".join(SHARED_WORDS[150:155]))] * 2,
    (None, " ".join(SHARED_WORDS[230:250])),
    (12, "ONE"),
    (13, "ab " * 20),
    (14, "É_x"),
    (15, None),
    (16, "?!"),
    (17, "words that no document has"),
]


@pytest.mark.parametrize("broadcasting", [True, False])
def test_contamination_matches_brute_force(spark, request, broadcasting):
    if not broadcasting:
        request.getfixturevalue("no_broadcasts")
    edge_cases = ["one" + " filler" * 19, "one" + " filler" * 20, "É-X", "é x"]
    texts = assign_sparse_ids(
        [
            *overlapping_texts(),
            *edge_cases,
            f"{prose(5, 50_000)} {BENCHMARK_ROWS[0][1]}",
        ]
    )
    report_df = measure_contamination(
        documents(spark, texts), benchmark(spark, BENCHMARK_ROWS)
    )
    expected = {
        doc_id: brute_force(text, BENCHMARK_ROWS) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(report_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )


def test_slop_matches_altered_phrases_within_text_bounds(spark):
    texts = {1: "x a b c d x", 2: "a b x c d", 3: "b a d c", 4: "d c b a", 5: "a d"}
    for item, slop, expected in (
        ("a b c d", 0, {1: 4, 2: 0, 3: 0, 4: 0, 5: 0}),
        ("a b c d", 1, {1: 4, 2: 4, 3: 0, 4: 0, 5: 0}),
        ("a b", 2, {1: 2, 2: 2, 3: 1, 4: 2, 5: 0}),
        ("c d", 2, {1: 2, 2: 2, 3: 1, 4: 2, 5: 0}),
    ):
        report_df = measure_contamination(
            documents(spark, texts), benchmark(spark, [(1, item)]), slop=slop
        )
        assert collect_by_id(report_df, "n_hit") == expected


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    docs_df = documents(
        spark, [(1, "one"), (1, "one"), (2, "two"), (2, "two"), (None, "one")]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ROWS))
    assert clean_df.columns == docs_df.columns
    assert sorted(str(row.doc_id) for row in clean_df.collect()) == ["2", "2", "None"]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ROWS)
        ).count()
        == 0
    )
    report_df = measure_contamination(
        documents(spark, {1: "one"}), benchmark(spark, [])
    )
    assert collect_by_id(report_df, "n_words", "n_hit", "contaminated") == {
        1: (1, 0, False)
    }


def test_saved_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = {
        1: "so the zebra ate the hay",
        2: "the zebra then ate the hay",
        3: "the zebra at long last ate the hay",
        4: "the hay ate the hay ate",
    }
    PositionalIndex.build(documents(spark, texts), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    queries_df = local_table(
        spark, [("p", "The zebra ate the hay")], "phrase_id string, text string"
    )
    phrases_df = queries_df.select("phrase_id", extract_terms("text").alias("terms"))
    assert collect_by_id(index.search(phrases_df), "start", "distance") == {1: (1, 0)}
    assert collect_by_id(index.search(phrases_df, slop=2), "start", "distance") == {
        1: (1, 0),
        2: (0, 1),
    }


def test_index_persists_shards_and_frequencies_without_leaking_tables(
    spark, tmp_path, configure
):
    index_dir = tmp_path / "it's an index [1]"
    tables_before = spark.sql("SHOW TABLES").collect()
    PositionalIndex.build(
        documents(spark, {1: "a b a", 2: "a " + prose(1, 200)}), str(index_dir)
    )
    assert spark.sql("SHOW TABLES").collect() == tables_before
    assert list(tmp_path.iterdir()) == [index_dir]
    for file in (index_dir / "postings").glob("*.parquet"):
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)

    configure({"spark.sql.shuffle.partitions": 5})
    index = PositionalIndex.open(spark, str(index_dir))
    assert collect_by_id(index.lengths().filter("doc_id = 1"), "n_words") == {1: 3}
    counts = Counter(row.term for row in index.postings.collect())
    assert dict(index.frequencies.collect()) == counts


def get_ancestor_operators(plan: str, leaf: str) -> list[str]:
    """Return the operator names from the given leaf up to the root of a printed query plan."""
    lines = plan.splitlines()
    (leaf_index,) = (n for n, line in enumerate(lines) if leaf in line)
    operators, depth = [], len(lines[leaf_index])
    for line in lines[leaf_index::-1]:
        node = line.lstrip(" :+-")
        if len(line) - len(node) < depth:
            operators = [*operators, node.split()[0]]
            depth = len(line) - len(node)
    return operators


def test_match_verification_does_not_shuffle_postings(
    spark, tmp_path, no_broadcasts, monkeypatch, capsys
):
    index = PositionalIndex.build(
        documents(spark, {1: "x a b c"}), str(tmp_path / "index")
    )
    phrases_df = local_table(spark, [("a b c",)], "phrase_id string")
    original_store, plans = Workspace.store, []

    def capture_plan_and_store(workspace, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_store(workspace, df)

    monkeypatch.setattr(Workspace, "store", capture_plan_and_store)
    matches_df = index.search(
        phrases_df.withColumn("terms", extract_terms("phrase_id"))
    )
    assert collect_by_id(matches_df, "start") == {1: 1}
    operators = get_ancestor_operators(plans[-1], ".postings_")
    assert "SortMergeJoin" in operators and "Exchange" not in operators
    assert sum(".postings_" in plan for plan in plans) == 2


@pytest.mark.parametrize("slop", range(5))
def test_proximity_search_with_repeated_terms_matches_brute_force(
    spark, tmp_path, slop
):
    rng = random.Random(0)
    texts = {
        n: rng.choices(["to", "be", "or", "not"], (5, 4, 2, 1), k=n % 14)
        for n in range(70)
    }
    texts[-1] = "to be or not".split()
    queries = ["to be or not to be", "be be be", "or to to"]
    counts = Counter(word for words in texts.values() for word in words)
    expected = {}
    for phrase, (doc_id, words) in product(queries, texts.items()):
        terms = phrase.split()
        term_positions = [
            [pos for pos, word in enumerate(words) if word == term] for term in terms
        ]
        rarest_offset = terms.index(min(terms, key=counts.get))
        for anchor, positions in product(
            term_positions[rarest_offset], product(*term_positions)
        ):
            match_key = phrase, doc_id, anchor - rarest_offset
            distance = max(
                abs(pos - match_key[2] - offset) for offset, pos in enumerate(positions)
            )
            if len(set(positions)) == len(positions) and distance <= expected.get(
                match_key, slop
            ):
                expected[match_key] = distance

    docs_df = documents(spark, {n: " ".join(words) for n, words in texts.items()})
    phrases_df = local_table(spark, zip(queries), "phrase_id string")
    phrases_df = phrases_df.withColumn("terms", extract_terms("phrase_id"))
    matches_df = PositionalIndex.build(docs_df, str(tmp_path / "index")).search(
        phrases_df, slop
    )
    assert {row[:3]: row.distance for row in matches_df.collect()} == expected
