"""Column expressions over broker topics of the form ``nbs/{site}/{type}/{sensor}/{measurement}``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def topic_levels(topic: Column) -> Column:
    """The topic split on '/', empty levels kept."""
    return F.split(topic, "/", -1)


def topic_level(levels: Column, index: int, default: str | None = None) -> Column:
    """Level ``index`` (0-based) of a split topic, or ``default`` when the topic is shorter."""
    value = F.get(levels, index)
    return value if default is None else F.coalesce(value, F.lit(default))


def subscription_regex(pattern: str) -> str:
    """Anchored Java regex for one subscription pattern.

    '+' matches exactly one level (any text, even empty); a final '#' matches
    zero or more remaining levels; every other level matches literally and
    case-sensitively.
    """
    levels = pattern.split("/")
    parts: list[str] = []
    multi = False
    for i, level in enumerate(levels):
        if level == "#" and i == len(levels) - 1:
            multi = True
            break
        parts.append("[^/]*" if level == "+" else re.escape(level))
    body = "/".join(parts)
    if multi:
        if not parts:
            return "^.*$"
        return "^" + body + "(/.*)?$"
    return "^" + body + "$"


def literal_prefix(pattern: str) -> str:
    """The literal text every matching topic starts with (may be empty)."""
    prefix: list[str] = []
    for level in pattern.split("/"):
        if level in ("+", "#"):
            return "/".join(prefix) + ("/" if prefix else "")
        prefix.append(level)
    return "/".join(prefix)


def matches_any(topic: Column, patterns: Iterable[str]) -> Column:
    """True when ``topic`` matches one of the subscription patterns.

    A prefix test is added beside the regular expressions so that the scan can
    skip row groups; an empty pattern list matches nothing.
    """
    patterns = list(patterns)
    if not patterns:
        return F.lit(False)
    prefixes = {literal_prefix(p) for p in patterns}
    if "" in prefixes:
        prefix_test = F.lit(True)
    else:
        prefix_test = None
        for prefix in sorted(prefixes):
            test = topic.startswith(prefix)
            prefix_test = test if prefix_test is None else (prefix_test | test)
    regex_test = None
    for pattern in patterns:
        test = topic.rlike(subscription_regex(pattern))
        regex_test = test if regex_test is None else (regex_test | test)
    return prefix_test & regex_test
