"""Adoption metrics: active users, seat utilization and overlap between tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatledger.functions.calendar import to_month_index
from seatledger.functions.numeric import (
    positive_or_null,
    safe_divide,
    relative_change,
    round_half_away_from_zero,
)
from seatledger.operators.activity import (
    get_active_dates,
    get_active_months,
    active_users,
    filter_user_activity,
    with_month,
    with_week,
)
from seatledger.operators.series import fill_gaps

# Trailing window sizes for ``rolling_active_users``, in days.
TRAILING_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def monthly_adoption(facts: DataFrame, tools: DataFrame) -> DataFrame:
    """Compute active users, activation rate and unused seats per month and registered tool.

    The rate may exceed 1, since a seat can be reassigned within a month.
    """
    return add_seat_utilization(active_users(with_month(facts), "month"), tools)


def add_seat_utilization(
    monthly_counts: DataFrame, tools: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Derive the ``monthly_adoption`` columns from ``active_users`` and append ``extra_cols``."""
    mau = F.col("active_users")
    seats = positive_or_null(F.col("licensed_seats"))
    return monthly_counts.join(tools, "tool_id").select(
        "month",
        "tool_id",
        "display_name",
        mau.alias("mau"),
        "licensed_seats",
        round_half_away_from_zero(safe_divide(mau, seats), 3).alias("activation_rate"),
        F.when(seats.isNotNull(), F.greatest(seats - mau, F.lit(0.0))).alias(
            "seats_inactive"
        ),
        "data_quality",
        *extra_cols,
    )


def weekly_adoption(facts: DataFrame) -> DataFrame:
    """Compute exact weekly active users per tool. Weeks start on Monday."""
    by_week_tool = with_week(filter_user_activity(facts)).groupBy("week", "tool_id")
    return by_week_tool.agg(F.count_distinct("user_id").alias("wau"))


def adoption_trend(adoption: DataFrame) -> DataFrame:
    """Compare MAU with three months earlier, flagging zero or negative growth as ``stalled``."""
    lag_window = (
        Window.partitionBy("tool_id")
        .orderBy(to_month_index("month"))
        .rangeBetween(-3, -3)
    )
    lagged_df = adoption.withColumn("mau_3_months_ago", F.max("mau").over(lag_window))
    growth = relative_change(F.col("mau"), F.col("mau_3_months_ago"))
    return lagged_df.select(
        "month",
        "tool_id",
        F.col("display_name").alias("tool"),
        "mau",
        "mau_3_months_ago",
        growth.alias("growth"),
        (growth <= 0).eqNullSafe(True).alias("stalled"),
    )


def rolling_active_users(facts: DataFrame) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active users per tool and day.

    Each active day opens an interval that ends when the window expires or the user is next active.
    A user's intervals never overlap, so the distinct user count is a running sum of interval starts
    minus ends. This avoids exploding each active day into 30 windows.
    """
    day = F.col("date")
    next_active_date = F.lead("date").over(
        Window.partitionBy("tool_id", "user_id").orderBy("date")
    )
    max_window_days = max(TRAILING_DAYS.values())
    intervals = (
        get_active_dates(facts)
        .withColumn(
            "gap", F.least(F.datediff(next_active_date, day), F.lit(max_window_days))
        )
        .groupBy("tool_id", "date", "gap")
        .count()
    )

    def build_event(window: str, event_date: Column, delta: Column) -> Column:
        return F.struct(
            F.lit(window).alias("window"),
            event_date.alias("date"),
            delta.alias("users"),
        )

    events = []
    for window, days in TRAILING_DAYS.items():
        end_date = F.date_add(day, F.least("gap", F.lit(days)))
        events += [
            build_event(window, day, F.col("count")),
            build_event(window, end_date, -F.col("count")),
        ]
    delta_sums = (
        F.sum(F.when(F.col("window") == window, F.col("users"))).alias(window)
        for window in TRAILING_DAYS
    )
    daily_deltas = (
        intervals.select("tool_id", F.inline(F.array(*events)))
        .groupBy("tool_id", "date")
        .agg(*delta_sums)
    )

    tool_window = Window.partitionBy("tool_id")
    daily_counts = fill_gaps(daily_deltas, ["tool_id"], "date", last=day).select(
        "date",
        "tool_id",
        *(
            F.sum(window).over(tool_window.orderBy("date")).alias(window)
            for window in TRAILING_DAYS
        ),
    )
    return (
        daily_counts.withColumn(
            "last_use", F.max(F.when(F.col("dau") > 0, day)).over(tool_window)
        )
        .filter(day <= F.col("last_use"))
        .select(
            *daily_counts.columns,
            safe_divide(F.col("dau"), F.col("mau")).alias("stickiness"),
        )
    )


def tool_overlap(facts: DataFrame) -> DataFrame:
    """Compute the shared user count and Jaccard similarity per month and pair of tools.

    Users are first counted by the set of tools they use. Pairs are generated from those few
    distinct sets, so the number of exploded rows does not grow with the number of users.
    """
    toolset_counts = (
        get_active_months(facts)
        .groupBy("month", "user_id")
        .agg(F.sort_array(F.collect_list("tool_id")).alias("tools"))
        .groupBy("month", "tools")
        .count()
    )
    remaining_tools = F.slice("tools", F.col("place") + 1, F.size("tools"))
    pairs = (
        toolset_counts.select("*", F.posexplode("tools").alias("place", "tool_a"))
        .withColumn("tool_b", F.explode(remaining_tools))
        .groupBy("month", "tool_a", "tool_b")
        .agg(F.sum("count").alias("users_both"))
    )

    # A self-pair holds the tool's total user count.
    intersection_size = F.col("users_both")
    is_self_pair = F.col("tool_a") == F.col("tool_b")
    tool_user_count = F.max(F.when(is_self_pair, intersection_size))
    pair_counts = pairs.select(
        "month",
        "tool_a",
        "tool_b",
        tool_user_count.over(Window.partitionBy("month", "tool_a")).alias("users_a"),
        tool_user_count.over(Window.partitionBy("month", "tool_b")).alias("users_b"),
        intersection_size,
    )
    union_size = F.col("users_a") + F.col("users_b") - intersection_size
    return pair_counts.filter(~is_self_pair).withColumn(
        "overlap", safe_divide(intersection_size, union_size)
    )
