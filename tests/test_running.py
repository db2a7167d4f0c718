import time

import pytest

from seatledger.jobs.running import run_concurrently


def test_step_failure_is_raised_only_after_other_steps_complete(spark):
    completed = []

    def slow_step():
        time.sleep(0.3)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]
