from seatledger.operators import partitioning
from seatledger.operators.audit import source_overlaps
from tests.builders import fact, facts, on, rows
from tests.shuffles import collect_shuffles


def test_overlap_audit_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "INPUT_BYTES_PER_PARTITION", 3000)

    def measure_rows_per_partition(users: int) -> float:
        records = [
            fact("05-04", f"user{n}", value=value, source=source)
            for n in range(users)
            for source, value in [("export", 1), ("api", 3)]
        ]
        audit_df = source_overlaps(facts(spark, *records))
        largest_shuffle = max(collect_shuffles(audit_df))
        assert rows(audit_df) == [
            (on("05-01"), "chatgpt", "active", users, users, users, 2, users)
        ]
        return largest_shuffle.rows / largest_shuffle.partitions

    assert measure_rows_per_partition(300) < 1.2 * measure_rows_per_partition(100)
