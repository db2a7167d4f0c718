"""Extract usage facts from landed vendor API pages.

A pull is one run of one connector. If any page failed, the whole pull is discarded, since a partial
pull would overwrite correct counts with smaller ones. The schemas below include only usage
metadata, so the parser skips conversation titles and other content, which never reach a column.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.functions.calendar import SECONDS_PER_DAY, epoch_seconds
from seatledger.functions.cells import identity, iso_day, non_empty
from seatledger.functions.numeric import zero_if_null
from seatledger.operators.audit import load_summary_aggregates
from seatledger.operators.keyed import keep_last
from seatledger.operators.measures import build_measures, unpivot_measures
from seatledger.operators.people import is_user_level
from seatledger.schemas import ORG_LEVEL
from seatledger.sources.scratch import Scratch

LOOKBACK_DAYS = 30

# Retention limit of the organization metrics API.
ORG_METRICS_MAX_DAYS = 27

_YEAR_10000 = 253_402_300_800

# Record schema for each endpoint.
_RECORD_FIELDS = {
    "users": "id: string, email: string",
    "conversations": (
        "user_id: string, owner_id: string, user_email: string, "
        "created_at: double, last_active_at: double"
    ),
    "coding_usage": (
        "date: string, actor_email: string, actor: struct<email_address: string, email: string>, "
        "core_metrics: struct<num_sessions: double, lines_of_code: struct<added: double>, "
        "commits_by_claude_code: double>"
    ),
    "org_metrics": "date: string, total_active_users: double, total_engaged_users: double",
}

# Endpoints that return a top-level array of records. The others nest the array under "data".
_BARE_ARRAYS = ("org_metrics",)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_END_OF_BODY = "nothing_follows_the_body"
_PAGE = ("pull_id", "page_no", "pulled_at", "requested_day")
_FACT = ("pull_id", "date", "user_id", "metric")
_PLACE = ("page_no", "position")


@dataclass(frozen=True)
class Connector:
    """A vendor API's source, tool, endpoints and transformation from parsed pages to facts."""

    source: str
    tool_id: str
    endpoints: tuple[str, ...]
    shape: Callable[[DataFrame, int], DataFrame]

    def facts(self, pages: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
        """Extract facts from this API's successful pulls, one per pull, date, user and metric."""
        parsed_pages = parse_pulls(pages, self.endpoints, Scratch(pages.sparkSession))
        return self.shape(parsed_pages, lookback_days).join(
            failed_pulls(parsed_pages), "pull_id", "left_anti"
        )


def parse_pages(
    pages: DataFrame, endpoints: Collection[str] = tuple(_RECORD_FIELDS)
) -> DataFrame:
    """Replace each page's body with its parsed records and the validity flag ``sound``.

    A page is valid if its status is 200 and its body is exactly one JSON value. Records go in the
    column named after the endpoint. One parse yields both; only bodies that do not match the schema
    are reparsed, to distinguish malformed JSON from a type mismatch. Materialize the result before
    using it.
    """
    is_endpoint = {endpoint: F.col("endpoint") == endpoint for endpoint in endpoints}
    parsed_pages = pages.withColumns(
        {
            name: F.when(is_endpoint[name], _parse_with_sentinel(name))
            for name in is_endpoint
        }
    )

    def get_records(endpoint: str, index: int) -> Column:
        value = F.get(F.col(endpoint)["items"], index)
        return value if endpoint in _BARE_ARRAYS else value["data"]

    def matches_schema(endpoint: str) -> Column:
        is_well_formed = F.col(endpoint)["misfit"].isNull() & (
            F.size(F.col(endpoint)["items"]) == 2
        )
        return (
            is_well_formed & F.get(get_records(endpoint, 1), 0)[_END_OF_BODY]
        ).eqNullSafe(True)

    is_valid_json = (
        reduce(operator.or_, map(matches_schema, is_endpoint)) | _is_one_json_value()
    )
    return parsed_pages.select(
        *_PAGE,
        "endpoint",
        ((F.col("http_status") == 200) & is_valid_json).alias("sound"),
        *(
            F.when(matches_schema(name), get_records(name, 0))
            .when(is_endpoint[name], _read_leniently(name))
            .alias(name)
            for name in is_endpoint
        ),
    )


def parse_pulls(
    pages: DataFrame, endpoints: Collection[str], scratch: Scratch
) -> DataFrame:
    """Parse and materialize all pages of the pulls that include any of the given endpoints.

    Other endpoints' bodies are read only as needed for pulls that mix them with these endpoints.
    """
    is_requested = F.col("endpoint").isin(*endpoints)
    pulls = pages.groupBy("pull_id").agg(
        (F.bool_or(is_requested) & F.bool_or(~is_requested)).alias("mixed")
    )
    mixed_pulls = pulls.filter("mixed").select("pull_id")
    min_pull_id, max_pull_id = mixed_pulls.agg(
        F.min("pull_id"), F.max("pull_id")
    ).first()
    selected_pages = pages.filter(is_requested)
    if min_pull_id is not None:
        other_pages = pages.filter(
            ~is_requested & F.col("pull_id").between(min_pull_id, max_pull_id)
        )
        selected_pages = selected_pages.unionByName(
            other_pages.join(mixed_pulls, "pull_id", "left_semi")
        )
    return scratch.store(parse_pages(selected_pages, endpoints))


def failed_pulls(pages: DataFrame) -> DataFrame:
    """Return the IDs of pulls with at least one invalid page in the output of ``parse_pages``."""
    return pages.filter("NOT sound").select("pull_id").distinct()


def get_pull_states(pages: DataFrame) -> DataFrame:
    """Return one row per pull and source in the parsed pages, with the pull's ``failed`` flag."""
    endpoint = F.col("endpoint")
    source = F.coalesce(
        *(F.when(endpoint.isin(*api.endpoints), api.source) for api in CONNECTORS)
    )
    pulls = pages.groupBy("pull_id").agg(
        F.collect_set(source).alias("sources"),
        F.bool_or(~F.col("sound")).alias("failed"),
    )
    return pulls.select("pull_id", F.explode("sources").alias("source"), "failed")


def extract_api_facts(
    pages: DataFrame, pull_states: DataFrame, lookback_days: int
) -> DataFrame:
    """Extract facts from the parsed pages of all successful pulls, tagged with tool and source."""
    facts_per_api = (
        api.shape(pages, lookback_days).withColumns(
            {"tool_id": F.lit(api.tool_id), "source": F.lit(api.source)}
        )
        for api in CONNECTORS
    )
    failed_pull_ids = pull_states.filter("failed").select("pull_id")
    return reduce(DataFrame.unionByName, facts_per_api).join(
        failed_pull_ids, "pull_id", "left_anti"
    )


def extract_directory_entries(pages: DataFrame) -> DataFrame:
    """Extract each user directory entry's ``id``, ``email`` and position within its pull."""
    return _extract_records(pages, "users")


def summarize_pulls(
    pull_states: DataFrame, facts: DataFrame, lookback_days: int
) -> DataFrame:
    """Summarize the load outcome, fact count and date range per pull and source."""
    is_failed = F.col("failed")
    load_stats = facts.groupBy("pull_id", "source").agg(*load_summary_aggregates())
    return pull_states.join(load_stats, ["pull_id", "source"], "left").select(
        "pull_id",
        "source",
        F.when(is_failed, "failed").otherwise("loaded").alias("outcome"),
        F.concat("source", F.lit(f":last{lookback_days}d")).alias("run_label"),
        F.when(~is_failed, zero_if_null("rows_loaded")).alias("rows_loaded"),
        "min_date",
        "max_date",
    )


def _extract_conversation_facts(pages: DataFrame, lookback_days: int) -> DataFrame:
    """Count conversations per user and day. Each counts once, on the UTC day it was last active."""
    last_active = F.col("last_active_at")
    event_seconds = F.when(last_active != 0, last_active).otherwise(F.col("created_at"))
    cutoff_seconds = epoch_seconds(F.col("pulled_at")) - lookback_days * SECONDS_PER_DAY
    conversations = (
        _extract_records(pages, "conversations")
        .filter((event_seconds >= cutoff_seconds) & (event_seconds < _YEAR_10000))
        .select(
            "pull_id",
            *_PLACE,
            F.coalesce(non_empty("user_id"), non_empty("owner_id")).alias("id"),
            "user_email",
            F.date_from_unix_date(
                F.floor(event_seconds / SECONDS_PER_DAY).cast("int")
            ).alias("date"),
        )
    )
    # Rows include their position, so distinct() deduplicates pages that landed twice. Aggregating
    # before the directory join reduces a high-volume account to about one row per day.
    account_counts = (
        conversations.distinct().groupBy("pull_id", "id", "user_email", "date").count()
    )
    # Records without an account ID never match. Key them by email to avoid skew on a null join key.
    join_key = F.coalesce(_account_key(), F.concat(F.lit("email:"), "user_email"))
    user_id = identity(F.coalesce("email", "user_email")).alias("user_id")
    user_counts = (
        account_counts.withColumn("key", join_key)
        .join(_build_directory_lookup(pages), ["pull_id", "key"], "left")
        .groupBy("pull_id", "date", user_id)
        .agg(F.sum("count").alias("conversations"))
        .filter(is_user_level())
    )
    measures = build_measures(active=F.lit(1), conversations=F.col("conversations"))
    return unpivot_measures(user_counts, measures, "pull_id", "date", "user_id")


def _build_directory_lookup(pages: DataFrame) -> DataFrame:
    valid_entries = extract_directory_entries(pages).filter(
        (F.col("id") != "") & (F.col("email") != "")
    )
    keyed_entries = valid_entries.select(
        "pull_id", _account_key().alias("key"), "email", *_PLACE
    )
    return keep_last(keyed_entries, ["pull_id", "key"], _PLACE).drop(*_PLACE)


def _account_key() -> Column:
    return F.concat(F.lit("id:"), "id")


def _extract_coding_facts(pages: DataFrame, lookback_days: int) -> DataFrame:
    """Extract daily activity, sessions, lines and commits per user for the days before the pull."""
    in_lookback = F.datediff(_pull_date(), "requested_day").between(1, lookback_days)
    raw_date = F.col("date")
    email = F.coalesce(
        *map(non_empty, ["actor_email", "actor.email_address", "actor.email"])
    )
    daily_records = _extract_records(
        pages.filter(in_lookback), "coding_usage"
    ).withColumns(
        {
            "date": F.when(raw_date.isNull(), F.col("requested_day")).otherwise(
                iso_day(raw_date)
            ),
            "user_id": identity(email),
        }
    )
    measures = build_measures(
        active=F.lit(1),
        sessions=F.col("core_metrics.num_sessions"),
        lines_added=F.col("core_metrics.lines_of_code.added"),
        commits=F.col("core_metrics.commits_by_claude_code"),
    )
    return _to_deduplicated_facts(
        daily_records.filter(F.col("date").isNotNull()), measures
    )


def _extract_org_facts(pages: DataFrame, lookback_days: int) -> DataFrame:
    """Extract organization-level daily active and engaged user counts."""
    daily_records = _extract_records(pages, "org_metrics").withColumns(
        {"date": iso_day(F.col("date")), "user_id": F.lit(ORG_LEVEL)}
    )
    recent_records = daily_records.filter(
        F.datediff(_pull_date(), "date") <= min(lookback_days, ORG_METRICS_MAX_DAYS)
    )
    measures = build_measures(
        active_users=F.col("total_active_users"),
        engaged_users=F.col("total_engaged_users"),
    )
    return _to_deduplicated_facts(recent_records, measures)


def _extract_records(pages: DataFrame, endpoint: str) -> DataFrame:
    """Explode an endpoint's parsed pages into records, keeping their positions within the pull."""
    return (
        pages.filter(F.col("endpoint") == endpoint)
        .select(*_PAGE, F.posexplode(endpoint).alias("position", "record"))
        .filter(F.col("record").isNotNull())
        .select(*_PAGE, "position", "record.*")
    )


def _to_deduplicated_facts(records: DataFrame, measures: Column) -> DataFrame:
    facts = unpivot_measures(records, measures, "pull_id", "date", "user_id", *_PLACE)
    return keep_last(facts, _FACT, _PLACE).drop(*_PLACE)


def _pull_date() -> Column:
    return F.col("pulled_at").cast("date")


def _records_schema(endpoint: str) -> str:
    return f"array<struct<{_RECORD_FIELDS[endpoint]}, {_END_OF_BODY}: boolean>>"


def _parse_with_sentinel(endpoint: str) -> Column:
    # Spark's JSON functions ignore anything after the first value. Append a sentinel to detect
    # this: it parses as the second of exactly two items only if the body is a single JSON value.
    schema = _records_schema(endpoint)
    sentinel = f'[{{"{_END_OF_BODY}":true}}]'
    if endpoint not in _BARE_ARRAYS:
        schema = f"struct<data: {schema}>"
        sentinel = f'{{"data":{sentinel}}}'
    wrapped_body = F.concat(F.lit('{"items":['), "body", F.lit(f",{sentinel}]}}"))
    return F.from_json(
        wrapped_body, f"items array<{schema}>, misfit string", _STRICT_JSON
    )


def _read_leniently(endpoint: str) -> Column:
    body = (
        F.concat(F.lit('{"data":'), "body", F.lit("}"))
        if endpoint in _BARE_ARRAYS
        else "body"
    )
    return F.from_json(body, f"data {_records_schema(endpoint)}", _STRICT_JSON)["data"]


def _is_one_json_value() -> Column:
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',"{_END_OF_BODY}"]'))
    trailing_items = F.slice(
        F.from_json(wrapped_body, "array<string>", _STRICT_JSON), 2, 2
    )
    return trailing_items.eqNullSafe(F.array(F.lit(_END_OF_BODY)))


CONVERSATION_LOG = Connector(
    "openai_api", "chatgpt", ("users", "conversations"), _extract_conversation_facts
)
CODING_USAGE = Connector(
    "claude_code_api", "claude_code", ("coding_usage",), _extract_coding_facts
)
ORG_METRICS = Connector("copilot_api", "copilot", ("org_metrics",), _extract_org_facts)
CONNECTORS = (CONVERSATION_LOG, CODING_USAGE, ORG_METRICS)
