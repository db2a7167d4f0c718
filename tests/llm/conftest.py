import os
from pathlib import Path

import pytest

from seatledger.llm import frames


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins so tests exercise the query plans used for large tables."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizers' files")
    return Path(os.environ["TOKENIZER_DIR"])
