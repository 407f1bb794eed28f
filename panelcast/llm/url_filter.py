"""Filter pages by URL using allow and block rules compiled into one automaton. Pages are never shuffled.

Rules are globs matched against a canonical form from :mod:`canonical_urls`, e.g. ``*.example.org/**`` for a whole site.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    lit,
    octet_length,
    pandas_udf,
    zeroifnull,
)

from panelcast.errors import InputError
from panelcast.llm.canonical_urls import as_written, extract_host_and_path
from panelcast.llm.glob_automaton import NO_MATCH, GlobAutomaton, escape_glob
from panelcast.llm.tables import sanitize_text

ALLOW, BLOCK = "allow", "block"

# Size limit for collecting a rules table to the driver; roughly the capacity of one automaton.
MAX_RULE_BYTES = 64 << 20

# Hostname keywords, path segments and file extensions that indicate ads, gambling, adult sites, forms and downloads.
_UNWANTED_HOST_WORDS = ("ads", "adserver", "casino", "porn", "spam", "tracker", "xxx")
_UNWANTED_FOLDERS = ("cart", "checkout", "login", "wp-admin")
_UNWANTED_FILE_TYPES = (
    "apk",
    "css",
    "exe",
    "gif",
    "jpg",
    "js",
    "mp3",
    "mp4",
    "png",
    "zip",
)


@dataclass(frozen=True)
class Rule:
    """A rule that applies ``verdict`` to canonical URLs matching ``glob``, with an optional ``name`` for reporting."""

    verdict: str
    glob: str
    name: str | None = None

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")


def build_site_rules(
    allow: Iterable[str] = (), block: Iterable[str] = ()
) -> list[Rule]:
    """Build rules for sites such as ``example.org/en/``, matching the host and its subdomains with that path prefix.

    Each rule is named after its site. Longer sites take precedence, and block rules win ties.
    """
    rules = [
        Rule(verdict, f"*.{escape_glob(site)}{suffix}", site)
        for verdict, sites in ((BLOCK, block), (ALLOW, allow))
        for site in sorted(sites)
        for suffix in (["**"] if "/" in site else ["", "/**"])
    ]
    return sorted(rules, key=lambda rule: -len(rule.name))


def unwanted_page_rules() -> list[Rule]:
    """Return unnamed rules that block pages unsuitable as training data and URLs without a host."""
    host_globs = [".", *(f"*[.-]{word}[.-]*" for word in _UNWANTED_HOST_WORDS)]
    prefixes = [*host_globs, *(f"**/{folder}" for folder in _UNWANTED_FOLDERS)]
    globs = [prefix + suffix for prefix in prefixes for suffix in ("", "/**")]
    return [
        Rule(BLOCK, glob)
        for glob in (
            *globs,
            *(f"**/*.{file_type}" for file_type in _UNWANTED_FILE_TYPES),
        )
    ]


def rules_from_table(df: DataFrame) -> list[Rule]:
    """Collect rules from a table of ``priority``, ``verdict``, ``glob`` and ``name``, highest priority first.

    Null priorities sort last. Ties put block rules first, then sort by glob and name. Rows are deduplicated and extra
    columns are ignored. Raises ``InputError`` if any row is invalid or the table is too large to compile.
    """
    rules_df = df.select("priority", "verdict", "glob", "name").distinct()
    is_valid = (
        coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
        & col("glob").isNotNull()
    )
    total_bytes = zeroifnull(
        F.sum(octet_length(concat_ws(" ", "verdict", "glob", "name")))
    )
    n_invalid, n_bytes = rules_df.agg(count_if(~is_valid), total_bytes).first()
    if n_invalid:
        raise InputError(
            f"{n_invalid} URL rules lack a glob, or a verdict of {ALLOW} or {BLOCK}"
        )
    if n_bytes > MAX_RULE_BYTES:
        raise InputError(
            f"the URL rules take {n_bytes} bytes; apply them in several filters"
        )
    sorted_df = rules_df.orderBy(desc("priority"), desc("verdict"), "glob", "name")
    return [Rule(row.verdict, row.glob, row.name) for row in sorted_df.collect()]


@dataclass(frozen=True)
class UrlFilter:
    """An ordered list of URL rules in which the first match wins.

    Rows are evaluated independently, regardless of id or duplicates. A URL that is null or has no ``://`` gets an
    empty host and path. Matching is linear in the length of the URL, which must fit in a task's memory.

    Attributes:
        otherwise: The default verdict or fallback filter, used when no rule matches.
        canonical: The function that converts a host and path to the canonical form these rules match against.
    """

    rules: Sequence[Rule]
    otherwise: str | UrlFilter = ALLOW
    canonical: Callable[[str, str], str] = as_written

    def judge(self, pages: DataFrame) -> DataFrame:
        """Evaluate each row, returning only ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``glob``.

        ``rule`` is the name of the matching rule. Both ``rule`` and ``glob`` are null if no rule matches.
        """
        host, path = extract_host_and_path(sanitize_text("url"))
        parsed_df = pages.select("page_id", host.alias("host"), path.alias("path"))
        decisions_df = parsed_df.withColumn(
            "decision", self._decision(pages.sparkSession, col("host"), col("path"))
        )
        return decisions_df.select(*parsed_df.columns, "decision.*")

    def keep(self, pages: DataFrame) -> DataFrame:
        """Filter to the rows whose ``url`` is allowed, preserving the input schema."""
        return pages.where(
            self._decision(
                pages.sparkSession, *extract_host_and_path(sanitize_text("url"))
            )["verdict"]
            == ALLOW
        )

    def _chain(self) -> list[UrlFilter]:
        return (
            [self, *self.otherwise._chain()]
            if isinstance(self.otherwise, UrlFilter)
            else [self]
        )

    def _decision(self, spark: SparkSession, host: Column, path: Column) -> Column:
        filters = self._chain()
        outcomes = [
            (rule.name, rule.verdict, rule.glob)
            for url_filter in filters
            for rule in url_filter.rules
        ]
        # The default verdict goes last so that NO_MATCH (-1) indexes it.
        outcomes.append((None, filters[-1].otherwise, None))
        masks = [
            vars(GlobAutomaton.of([rule.glob for rule in url_filter.rules]))
            for url_filter in filters
        ]
        rules_bc = spark.sparkContext.broadcast(
            (masks, pd.DataFrame(outcomes, columns=["rule", "verdict", "glob"]))
        )
        canonicalizers = [url_filter.canonical for url_filter in filters]

        @pandas_udf("rule string, verdict string, glob string")
        def match_rules(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
            automata, outcomes_pdf = rules_bc.value
            rule_indices = np.full(len(hosts), NO_MATCH)
            rule_offset = 0
            for fields, canonicalize in zip(automata, canonicalizers):
                automaton = GlobAutomaton(**fields)
                unmatched = np.flatnonzero(rule_indices == NO_MATCH)
                matches = automaton.first_matches(
                    list(
                        map(canonicalize, hosts.take(unmatched), paths.take(unmatched))
                    )
                )
                rule_indices[unmatched] = np.where(
                    matches == NO_MATCH, NO_MATCH, rule_offset + matches
                )
                rule_offset += len(automaton.last_bits)
            return outcomes_pdf.take(rule_indices).reset_index(drop=True)

        return match_rules(host, path)
