"""Tests for the named queries and the corpus pipeline on sample tables and edge-case rows."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seatledger.llm import queries, queries_sql
from seatledger.llm.frames import Workspace
from seatledger.llm.token_store import TokenStore
from seatledger.sources.tables import local_table
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_edits,
)
from tests.llm.test_mixing import reference_mixture
from tests.llm.test_repeated_text import expected_bytes, actual_bytes

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, prose(0, 100_000)]),
    (None, "a"),
    (3, "one"),
    (3, None),
]
SQL_QUERY_NAMES = {name for name in vars(queries_sql) if not name.startswith("_")}


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.upper() in SQL_QUERY_NAMES]
)
def test_query_matches_reference_sql(spark, folder, name):
    sql = getattr(queries_sql, name.upper())
    assert_matches_sql(getattr(queries, name)(spark, folder), sql, folder)


def test_repeated_bytes_match_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = queries.read_input(spark, folder, "documents")
    expected = expected_bytes(collect_by_id(docs, "text"), 50)
    assert actual_bytes(docs) == expected
    counts = {
        doc_id: (size - len(retained), len(spans))
        for doc_id, (size, spans, retained) in expected.items()
    }
    assert (
        collect_by_id(queries.repeated_bytes(spark, folder), "n_removed", "n_spans")
        == counts
    )


@pytest.mark.parametrize(
    ("query", "label", "rare"),
    [(queries.quality_scores, "quality", 0), (queries.toxicity_scores, "toxic", 1)],
)
def test_held_out_precision_and_recall(spark, data_dir, query, label, rare):
    folder = str(data_dir / "sf0.1")
    scores = query(spark, folder).where("held_out")
    labeled_pdf = scores.join(
        queries.read_input(spark, folder, "labels"), "doc_id"
    ).toPandas()
    y_true = labeled_pdf[label] == rare
    y_pred = labeled_pdf.predicted == rare
    assert min(y_true[y_pred].mean(), y_pred[y_true].mean()) >= 0.9


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_mixture_applies_temperature_preserves_token_count_and_matches_reference(
    spark, data_dir, size
):
    docs = pq.read_table(data_dir / size / "documents.parquet").to_pydict()
    rows = list(zip(docs["doc_id"], docs["text"], docs["source"]))
    exponent, total_tokens, expected = reference_mixture(rows, queries.EVENING_OUT)
    sampled = queries.source_mixture(spark, str(data_dir / size)).drop("text").collect()
    assert 0.1 < sampled[0].exponent < 0.9 and sampled[0].exponent == pytest.approx(
        exponent
    )
    assert {(row.doc_id, row.epoch): row.progress for row in sampled} == pytest.approx(
        expected
    )
    assert sum(row.n_tokens for row in sampled) == pytest.approx(total_tokens, rel=0.01)


def write_inputs(spark, folder, texts, labels, benchmark_items) -> str:
    source = F.when(F.col("doc_id") % 10 > 0, "large")
    tables = {
        "documents": documents(spark, texts).withColumn("source", source),
        "labels": local_table(spark, labels, "doc_id long, quality int"),
        "benchmark": local_table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path, tokenizer_dir):
    # The low-quality documents, duplicates and benchmark passage are synthetic.
    clean = {doc_id: prose(doc_id, 50 + doc_id) for doc_id in range(100)}
    low_quality = {
        doc_id: "$$$ ".join(prose(doc_id, 60).split()) for doc_id in range(100, 130)
    }
    duplicates = {
        130: clean[90],
        131: with_edits(clean[91], 0, 0).replace(" ", "\n", 9) + " more",
    }
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(130)]
    folder = write_inputs(
        spark, tmp_path, clean | low_quality | duplicates, labels, [(1, clean[5][:200])]
    )

    input_docs = docs = queries.read_input(spark, folder, "documents")
    ids_by_stage, workspace = {}, Workspace(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = workspace.store(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert ids_by_stage["quality"] == [*clean, *duplicates]
    assert ids_by_stage["near_dedup"] == [*clean]
    assert ids_by_stage["decontamination"] == [
        doc_id for doc_id in clean if doc_id != 5
    ]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and ids_by_stage["mixing"].count(10) == 2
    )

    output = str(tmp_path / "tokens")
    index_rows = corpus_pipeline.run(spark, folder, output).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    token_ids = {
        doc_id: np.array([*tokenizer.encode(clean[doc_id]).ids, 1], "<u4")
        for doc_id in clean
    }
    expected = [
        (doc_id, zlib.crc32(token_ids[doc_id])) for doc_id in ids_by_stage["mixing"]
    ]
    assert [(row.doc_id, row.ids_crc32) for row in index_rows] == expected
    assert TokenStore.open(spark, output).index().count() == len(index_rows)
    schedule = pq.read_table(f"{output}.schedule").to_pydict()
    assert sorted(schedule["doc_id"]) == ids_by_stage["mixing"] != schedule["doc_id"]
    assert schedule["progress"] == sorted(schedule["progress"])


@pytest.mark.parametrize("texts", [[], EDGE_CASE_ROWS])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, texts):
    index_rows = corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, texts, [], [])
    ).collect()
    assert bool(index_rows) == bool(texts)
    assert {row.doc_id for row in index_rows} <= dict(texts).keys()


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.source_mixture])
def test_plans_have_no_python_udfs_or_cross_joins(spark, folder, monkeypatch, query):
    step_dfs, original_store = [], Workspace.store
    monkeypatch.setattr(
        Workspace,
        "store",
        lambda *args: step_dfs.append(args[1]) or original_store(*args),
    )
    step_dfs.append(query(spark, folder))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plans)
