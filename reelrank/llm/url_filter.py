"""URL allowlist and blocklist filtering.

Rules are stored in a trie keyed by reversed host labels, then by path segments. Each URL takes a single traversal, so
lookup cost depends on the URL's length rather than the number of rules.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, regexp_extract, translate

from reelrank.arrays import register_pickle_by_value
from reelrank.llm.corpus import text_or_empty, with_struct_fields
from reelrank.llm.workers import make_struct_array, to_list

register_pickle_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
# The trie is broadcast to every worker and takes several hundred bytes per rule.
MAX_RULES = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel keys for a host's path subtrie and the rules that end at a node. Regular children have string keys.
_PATHS, _RULES = 0, 1


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` (if any) and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows, up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The matching rule with the longest combined
    host and path takes precedence. Ties go to the longer host, then to block over allow. Unmatched URLs get
    ``default``. Rows are evaluated independently without a shuffle, and existing output columns are overwritten.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"At most {MAX_RULES} rules can be broadcast, got {len(rules)}"
        )
    if invalid_verdicts := {default, *(rule.verdict for rule in rules)} - {
        ALLOW,
        BLOCK,
    }:
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, got {invalid_verdicts}")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            find_longest_match(trie.value, *parts) or (None, default)
            for parts in zip(to_list(hosts), to_list(paths))
        ]
        names, verdicts = (
            pa.array([pair[index] for pair in matches], pa.string())
            for index in range(2)
        )
        return make_struct_array(rule=names, verdict=verdicts)

    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parts = {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }
    return with_struct_fields(pages.withColumns(parts), match_rules("host", "path"))


def build_trie(rules: Sequence[UrlRule]) -> dict:
    """Build the rule trie as nested dictionaries.

    The text after a path's last slash is matched as a segment prefix. Each node indexes its rules by prefix length and
    then by prefix, so a URL needs one lookup per distinct length, however many rules share a directory.
    """
    root: dict = {}
    for verdict, host, path in rules:
        host = host.translate(_ASCII_LOWERCASE_TABLE)
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES, len(prefix)):
            node = node.setdefault(key, {})
        if verdict == BLOCK or prefix not in node:
            node[prefix] = (host + path, verdict)
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the longest matching rule, or ``None`` if no rule matches."""
    best = None
    segments = path.split("/")
    host_node = trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            break
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, rules in path_node.get(_RULES, {}).items():
                if (rule := rules.get(segment[:length])) and (
                    best is None or len(rule[0]) >= len(best[0])
                ):
                    best = rule
            path_node = path_node.get(segment)
    return best
