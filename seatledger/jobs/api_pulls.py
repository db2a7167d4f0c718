"""Incrementally load landed API pages. An external process with vendor credentials fetches them.

Each page is recorded in ``PROCESSED_PAGES``, committed together with its pull's ingest log row. A
run parses only pulls that have an unprocessed page, and parses them in full, so a pull whose pages
arrive across multiple runs is eventually complete.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import utc_timestamp_literal, utc_now
from seatledger.functions.numeric import zero_if_null
from seatledger.jobs.loads import Load, run_loads
from seatledger.jobs.problems import build_problem_rows
from seatledger.jobs.running import logger, run_concurrently
from seatledger.operators import api_pages
from seatledger.operators.api_pages import CONNECTORS, LOOKBACK_DAYS
from seatledger.operators.keyed import keep_last
from seatledger.schemas import API_PAGES, FACTS, INGEST_LOG, Table
from seatledger.sources.scratch import Scratch
from seatledger.sources.tables import local_table
from seatledger.sources.warehouse import Warehouse

PROCESSED_PAGES = Table(
    "page_receipts", dict.fromkeys(API_PAGES.key, "bigint"), key=API_PAGES.key
)


def load_pulls(
    warehouse: Warehouse,
    pages: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert new valid pulls (latest pull wins) and return one outcome per pull and source."""
    prepare_load = partial(
        prepare_pulls, warehouse, pages, lookback_days, loaded_at or utc_now()
    )
    (outcomes,) = run_loads(warehouse, prepare_load)
    for row in (
        summarize_source_outcomes(outcomes)
        .filter(F.col("outcome") == "skipped")
        .collect()
    ):
        logger.warning("skipped %s: no new pages have landed", row.source)
    return outcomes


def prepare_pulls(
    warehouse: Warehouse,
    pages: DataFrame,
    lookback_days: int,
    loaded_at: datetime,
    scratch: Scratch,
    history: Callable[[], DataFrame] | None = None,
    again: bool = False,
) -> Load:
    """Build the ``Load`` for pulls with new pages. Failed pulls produce problem rows and no facts.

    Previously processed pages of those pulls are reread from ``history``, or from ``pages`` by
    default. A pull fails if one of them is missing, since the remaining pages would undercount.
    If ``again`` is set, all given pulls are reloaded, overwriting matching facts from other feeds.
    """
    pages, new_keys, may_be_late = _find_pending_pages(
        warehouse, pages, history, again, scratch
    )
    parsed_pages = scratch.store(api_pages.parse_pages(pages))
    states = scratch.store(api_pages.get_pull_states(parsed_pages))
    api_facts = scratch.store(
        api_pages.extract_api_facts(parsed_pages, states, lookback_days)
    )
    lineage = {
        "ingested_at": utc_timestamp_literal(loaded_at),
        "feed": F.lit("pulls"),
        "load_id": F.col("pull_id"),
        "row_no": F.lit(None).cast("bigint"),
    }
    latest_facts = keep_last(api_facts, FACTS.key, ["pull_id"]).withColumns(lineage)
    facts, outcomes = run_concurrently(
        warehouse.spark,
        lambda: scratch.store(latest_facts.select(*FACTS.columns)),
        lambda: scratch.store(
            api_pages.summarize_pulls(states, api_facts, lookback_days)
        ),
    )
    ingest_log = outcomes.filter(F.col("rows_loaded") > 0).withColumns(
        {
            "file_or_run": F.col("run_label"),
            "ingested_at": utc_timestamp_literal(loaded_at),
        }
    )
    return Load(
        facts,
        journal={
            INGEST_LOG: ingest_log.select(*INGEST_LOG.columns),
            PROCESSED_PAGES: new_keys,
        },
        problems=build_problem_rows(
            states.filter("failed"), "failed_pull", "pull_id", "source"
        ),
        outcomes=outcomes,
        may_be_late=may_be_late,
    )


def summarize_source_outcomes(outcomes: DataFrame) -> DataFrame:
    """Summarize each API: ``failed`` if any pull failed, ``skipped`` if none, else ``loaded``."""
    sources = [(connector.source,) for connector in CONNECTORS]
    totals = outcomes.groupBy("source").agg(
        F.count("*").alias("pulls"),
        F.count_if(F.col("outcome") == "failed").alias("failed_pulls"),
        F.sum("rows_loaded").alias("rows_loaded"),
    )
    failures = F.col("failed_pulls")
    outcome = (
        F.when(failures > 0, "failed")
        .when(failures == 0, "loaded")
        .otherwise("skipped")
    )
    counts = (zero_if_null(name).alias(name) for name in totals.columns[1:])
    sources_df = local_table(outcomes.sparkSession, sources, "source string")
    return sources_df.join(totals, "source", "left").select(
        "source", outcome.alias("outcome"), *counts
    )


def _find_pending_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    history: Callable[[], DataFrame] | None,
    again: bool,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame, bool]:
    """Return the pages to parse, the new page keys, and whether the data may be late-arriving."""
    key_cols = list(PROCESSED_PAGES.key)
    if PROCESSED_PAGES.name not in warehouse.table_names():
        return pages, pages.select(key_cols).distinct(), False
    processed_keys = warehouse.read(PROCESSED_PAGES)
    unprocessed_keys = (
        pages.select(key_cols).join(processed_keys, key_cols, "left_anti").distinct()
    )
    pending_keys = pages.select(key_cols).distinct() if again else unprocessed_keys
    pending_keys, metrics = scratch.measure(pending_keys, oldest=F.min("pull_id"))
    new_keys = unprocessed_keys if again else pending_keys
    min_pending_id = metrics["oldest"]
    max_loaded_id = processed_keys.agg(F.max("pull_id")).first()[0]
    # This predicate is pushed down to the scan, so older pages are not read.
    is_recent = F.col("pull_id") >= F.lit(min_pending_id)
    new_pages = pages.filter(is_recent).join(pending_keys, key_cols, "left_semi")
    if None in (min_pending_id, max_loaded_id) or min_pending_id > max_loaded_id:
        return new_pages, new_keys, False
    landed_pages = (history() if history else pages).filter(is_recent)
    prior_keys = processed_keys.filter(is_recent).join(
        pending_keys, "pull_id", "left_semi"
    )
    # A missing page gets a null body from the left join, which fails its pull.
    prior_pages = prior_keys.join(
        landed_pages.join(pending_keys, "pull_id", "left_semi"), key_cols, "left"
    )
    return new_pages.unionByName(prior_pages), new_keys, True
