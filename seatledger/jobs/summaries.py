"""Store daily sketches for estimating active users over any period without scanning the facts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import in_months
from seatledger.operators.activity import of_months
from seatledger.operators.sketches import daily_user_sketches
from seatledger.schemas import Table
from seatledger.sources.warehouse import Warehouse

USER_SKETCHES = Table(
    "daily_user_sketches",
    {"date": "date", "tool_id": "string", "sketch": "binary"},
    key=("date", "tool_id"),
)


def store_user_sketches(
    warehouse: Warehouse, facts: DataFrame, months: Collection[date] | None = None
) -> None:
    """Compute and store sketches for all facts, or only for the ``months`` affected by a load.

    Sketches do not support deletion, so restated months are recomputed rather than merged.
    """
    if months is None:
        sketches = daily_user_sketches(facts)
    else:
        unchanged_sketches = warehouse.read(USER_SKETCHES).filter(
            ~in_months(F.col("date"), months)
        )
        sketches = unchanged_sketches.unionByName(
            daily_user_sketches(of_months(facts, months))
        )
    warehouse.replace(USER_SKETCHES, sketches)
