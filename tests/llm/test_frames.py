from seatledger.llm import frames


def test_overlapping_overrides_restore_session_config(spark, configure):
    configure({frames._SHUFFLE_CLEANUP: "false"})
    first, second = (
        frames.holding(spark, frames._SHUFFLE_CLEANUP, "true") for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(frames._SHUFFLE_CLEANUP) == "true"
    assert spark.conf.get(frames._SHUFFLE_CLEANUP) == "false"


def test_broadcast_if_small_respects_byte_limit(spark, configure, monkeypatch, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 5000)
    for text_expr, expected in (
        ("string(null)", True),
        ("'x'", True),
        ("repeat('é', 300)", False),
    ):
        lookup_df = frames.broadcast_if_small(
            spark.range(10).selectExpr("id", f"{text_expr} AS name")
        )
        spark.range(100).join(lookup_df, "id").explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == expected


def test_prefilter_drops_most_unmatched_rows_without_broadcasting_keys(
    spark, no_broadcasts
):
    docs_df = spark.range(100_000).toDF("doc_id")
    keys_df = spark.range(0, 100_000, 50).selectExpr("int(id) AS doc_id")
    retained_ids = {
        row.doc_id
        for row in frames.prefilter_by_keys(docs_df, keys_df, "doc_id").collect()
    }
    assert retained_ids >= set(range(0, 100_000, 50)) and len(retained_ids) < 4000
