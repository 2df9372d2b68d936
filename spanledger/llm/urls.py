"""URL parsing and allow/block rule matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, get, lit, regexp_extract

from spanledger.llm.columns import ascii_lower, nested_literal

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_idx)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    Like the other components, it is empty if the URL is null or has no ``://``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def extract_query(url: Column) -> Column:
    """Extract the query string: the text after the ``?`` that ends the path, up to ``#``."""
    return _extract_url_part(url, 3)


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching ``rule`` and its ``verdict``, or null if no rule matches.

    A rule such as ``example.org/news/`` matches its host and all subdomains when the rule's path is
    a prefix of the URL's path. Ties go to the rule listed first.
    """
    entries = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rest = rule.partition("/")
        suffix = f".{rule_host.lower()}"
        entries.append(
            {
                "rule": rule,
                "verdict": rules[rule],
                "suffix": suffix,
                "path": slash + rest,
            }
        )
    matches = F.filter(
        nested_literal(
            entries,
            "array<struct<rule:string, verdict:string, suffix:string, path:string>>",
        ),
        lambda entry: concat(lit("."), host).endswith(entry["suffix"])
        & path.startswith(entry["path"]),
    )
    return get(matches, 0)
