"""Allow or block pages by URL, using the longest matching rule.

A rule consists of a host and a path prefix. It matches URLs on that host or any subdomain whose
path starts with the prefix. Rules are stored in a trie keyed by host labels in reverse order and
then by path segments, so classifying a URL takes a few steps regardless of the number of rules.

The trie is broadcast to avoid shuffling pages. Rule sets that exceed the broadcast limits stay in a
table keyed by trie node, and each URL is joined to the nodes along its lookup path.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatledger.llm.frames import Workspace, map_columns

ALLOW, BLOCK = "allow", "block"

# Limits on total labels and segments, and on rule bytes, cap the trie at about 150 MB per worker.
MAX_TRIE_STEPS = 500_000
MAX_TRIE_BYTES = 8 << 20

_ADDED = ("host", "path", "rule", "verdict")
_URL = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """A URL rule. The greatest matching tuple takes precedence. Lengths are in characters."""

    length: int
    host_length: int
    verdict: str
    host: str
    path: str


class RuleTrie:
    """A trie of rules, with host labels leading to subdomains and path segments to directories.

    Nodes are integer ids, and the root is 0. Each rule is stored at the node of its path's last
    directory, keyed by the text after the final slash.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._labels: dict[tuple[int, str], int] = {}
        self._segments: dict[tuple[int, str], int] = {}
        self._rules: dict[tuple[int, str], Rule] = {}
        for rule in rules:
            node, (*directories, last_segment) = 0, rule.path.split("/")
            for label in reversed(rule.host.split(".")):
                node = self._labels.setdefault((node, label), self._new_node())
            for directory in directories:
                node = self._segments.setdefault((node, directory), self._new_node())
            self._rules[node, last_segment] = max(
                rule, self._rules.get((node, last_segment), rule)
            )
        self._ending_lengths: dict[int, list[int]] = {}
        for node, length in {
            (node, len(last_segment)) for node, last_segment in self._rules
        }:
            self._ending_lengths.setdefault(node, []).append(length)

    def longest_match(self, host: str, path: str) -> Rule | None:
        segments = path.split("/")
        matches = (
            rule for node in self._domains(host) for rule in self._along(node, segments)
        )
        return max(matches, default=None)

    def _new_node(self) -> int:
        return len(self._labels) + len(self._segments) + 1

    def _domains(self, host: str) -> Iterator[int]:
        node = 0
        for label in reversed(host.split(".")):
            if (node := self._labels.get((node, label))) is None:
                return
            yield node

    def _along(self, node: int, segments: list[str]) -> Iterator[Rule]:
        for segment in segments:
            for length in self._ending_lengths.get(node, ()):
                if rule := self._rules.get((node, segment[:length])):
                    yield rule
            if (node := self._segments.get((node, segment))) is None:
                return


def parse_rules(entries: DataFrame) -> DataFrame:
    """Rules from rows of a ``verdict`` and an ``entry`` such as ``example.com/en/``, as lists have.

    An entry without a slash covers every path. Blank and null entries, and comments that start with
    ``#``, are left out.
    """
    entry = F.btrim("entry", F.lit(string.whitespace))
    return entries.filter((entry != "") & ~entry.startswith("#")).select(
        "verdict",
        F.substring_index(entry, "/", 1).alias("host"),
        F.regexp_extract(entry, "(?s)/.*", 0).alias("path"),
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, bare_hosts: bool = False
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages`` based on ``url``.

    The host follows the first ``://`` and has ASCII letters lowercased. The path runs from there to
    any ``?`` or ``#`` and is not normalized. With ``bare_hosts``, credentials, the port and a
    trailing dot are stripped from the host so they cannot be used to bypass a rule.

    ``rules`` has ``verdict``, ``host`` and ``path``. The longest matching rule applies; ties go to
    the longer host, then to a block rule. If none matches, ``rule`` is null and the verdict is
    ``default``. Null rule paths are treated as empty, and rules are deduplicated. A rule with a
    missing host or an unknown verdict raises ``ValueError``.

    A URL that is null or lacks ``://`` gets an empty host and path and matches no rule. URLs may be
    of any length. Duplicate rows are kept, and empty input produces empty output. Input columns are
    preserved unless they share a name with one of the four added columns.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL, group) for group in (1, 2)
    )
    if bare_hosts:
        host = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")
    parsed_pages = pages.select(
        F.struct("*").alias("page"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    rules = Workspace(pages.sparkSession).store(_rank_rules(rules))
    classified = _with_best_rule(parsed_pages, rules)
    passthrough_columns = [name for name in pages.columns if name.lower() not in _ADDED]
    return classified.select(
        *(F.col("page")[name].alias(name) for name in passthrough_columns),
        "host",
        "path",
        F.concat("winner.host", "winner.path").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def filter_allowed_pages(pages: DataFrame, rules: DataFrame, **options) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with only their original columns."""
    classified = classify_urls(
        pages.select("url", F.struct("*").alias("row")), rules, **options
    )
    return classified.filter(F.col("verdict") == ALLOW).select("row.*")


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _labels() -> Column:
    return F.split("host", r"\.")


def _segments() -> Column:
    return F.split("path", "/")


def _rank_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = F.coalesce("path", F.lit(""))
    ranked = rules.select(
        F.length(host) + F.length(path), F.length(host), "verdict", host, path
    )
    return ranked.toDF(*Rule._fields).distinct()


def _with_best_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    is_valid = F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    invalid, n_steps, n_bytes, max_labels, max_segments = rules.agg(
        F.min(F.when(~is_valid.eqNullSafe(True), F.struct("verdict", "host", "path"))),
        F.sum(F.size(_labels()) + F.size(_segments())),
        F.sum(F.octet_length(F.concat("host", "path"))),
        F.max(F.size(_labels())),
        F.max(F.size(_segments())),
    ).first()
    if invalid:
        raise ValueError(
            f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {invalid}"
        )
    if n_steps and (n_steps > MAX_TRIE_STEPS or n_bytes > MAX_TRIE_BYTES):
        return _match_with_join(pages, rules, max_labels, max_segments)
    trie = pages.sparkSession.sparkContext.broadcast(
        RuleTrie(map(Rule._make, rules.collect()))
    )
    best_rule = map_columns(
        partial(_match_with_trie, trie), rules.schema.toDDL(), "host", "path"
    )
    return pages.withColumn("winner", best_rule)


def _match_with_trie(trie: Broadcast, hosts: pa.Array, paths: pa.Array) -> pa.Array:
    field_types = [pa.int32()] * 2 + [pa.string()] * 3
    best_rules = list(
        map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
    )
    return pa.array(best_rules, pa.struct(zip(Rule._fields, field_types)))


def _match_with_join(
    pages: DataFrame, rules: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Perform the trie lookup as a join, limited to the maximum rule depth.

    Both sides of each join are plain rows, so adaptive query execution can split skewed node keys.
    """

    def explode_depths(parts: Column, max_depth: int) -> Column:
        return F.explode(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max_depth))))

    def build_node_key(labels: Column, segments: Column) -> Column:
        domain = F.slice(_labels(), -labels, labels)
        directories = F.slice(_segments(), 1, segments - 1)
        return F.struct(domain.alias("domain"), directories.alias("folders")).alias(
            "node"
        )

    workspace = Workspace(pages.sparkSession)
    join_keys = ["host", "path"]
    rule_nodes = rules.select(
        build_node_key(F.size(_labels()), F.size(_segments())),
        F.struct("*").alias("rule"),
    )
    url_nodes = (
        workspace.store(pages.select(join_keys).distinct())
        .withColumn("labels", explode_depths(_labels(), max_labels))
        .withColumn("segments", explode_depths(_segments(), max_segments))
        .select(*join_keys, build_node_key(F.col("labels"), F.col("segments")))
    )
    matches = url_nodes.join(rule_nodes, "node").filter(
        F.col("path").startswith(F.col("rule.path"))
    )
    best_rules = workspace.store(
        matches.groupBy(join_keys).agg(F.max("rule").alias("winner"))
    )
    return pages.join(best_rules, join_keys, "left")
