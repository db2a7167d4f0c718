import hashlib

import pytest
from seatledger.operators.fingerprints import compute_file_digests
from tests.builders import lines, rows, tool

SAMPLE_FILES = {"icertis.csv": ["date,ai_reviews", "2026-05-04,8"]}
REAL_FILES = {"rovo.csv": ["date,users", "2026-05-04,7", "2026-05-04,3"]}


def test_file_digests_match_sha256_of_raw_bytes(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    files = {"a.csv": [f'é,"{number}\n"' for number in range(50)], "b.csv": [""]}
    contents = {name: "\n".join([*text, ""]).encode() for name, text in files.items()}
    assert rows(compute_file_digests(lines(spark, files).repartition(5))) == [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
