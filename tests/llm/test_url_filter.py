"""Tests for URL filtering and glob matching. All URLs and rules are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from panelcast.errors import InputError
from panelcast.llm import glob_automaton, queries
from panelcast.llm.canonical_urls import resolved
from panelcast.llm.glob_automaton import NO_MATCH, GlobAutomaton, escape_glob
from panelcast.llm.url_filter import (
    BLOCK,
    Rule,
    UrlFilter,
    build_site_rules,
    rules_from_table,
    unwanted_page_rules,
)
from tests.llm.corpora import with_conflicting_columns

# Glob fragments mapped to their equivalent regular expressions.
GLOB_TO_REGEX = {
    **{char: char for char in "ab/é"},
    "?": "[^/]",
    "a*": "a[^/]*",
    "b**": "b.*",
    "[a-c]": "[a-c]",
    "[!a🍵]": "[^a🍵]",
    "[]-]": r"[\]-]",
    r"\*": r"\*",
}


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def reference_site_verdict(url, allow, block):
    """Return the host, path, longest matching site and its verdict, using plain string comparisons."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + rest
    matches = [
        (len(site), site, verdict)
        for verdict, sites in (("allow", allow), ("block", block))
        for site in sites
        if f".{host}".endswith("." + site.partition("/")[0])
        and path.startswith("".join(site.partition("/")[1:]))
    ]
    return host, path, *max(matches, default=(0, None, None))[1:]


@pytest.mark.parametrize("seed", range(5))
def test_first_match_agrees_with_regex(seed, monkeypatch):
    monkeypatch.setattr(glob_automaton, "WORDS_PER_STEP", 500)
    rng = random.Random(seed)
    patterns = [
        rng.choices(list(GLOB_TO_REGEX), k=length)
        for length in sorted(rng.choices(range(7), k=150), reverse=True)
    ]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, pattern)), re.DOTALL)
        for pattern in patterns
    ]
    texts = [
        "".join(rng.choices("aaabbbc/é*]\n🍵", k=rng.randint(0, 9)))
        for _ in range(2000)
    ]
    automaton = GlobAutomaton.of(list(map("".join, patterns)))
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), NO_MATCH)
        for text in texts
    ]
    assert len(automaton.start) > 5 and len(set(expected)) > 30
    assert automaton.first_matches(texts).tolist() == expected


def test_long_and_wildcard_heavy_patterns_match_in_linear_time():
    literal = "x[*?\\" * 40
    automaton = GlobAutomaton.of(["*a" * 30 + "b", escape_glob(literal), "**"])
    texts = ["a" * 20_000, "a" * 20_000 + "b", literal, literal[:-1], ""]
    assert automaton.first_matches(texts).tolist() == [2, 0, 1, 2, 2]
    assert GlobAutomaton.of([]).first_matches(["a", ""]).tolist() == [NO_MATCH] * 2
    assert automaton.first_matches([]).tolist() == []


@pytest.mark.parametrize(
    "words_per_step", [1, 1000], ids=["each head alone", "heads together"]
)
def test_pruning_state_words_of_failed_patterns_preserves_matches(
    monkeypatch, words_per_step
):
    monkeypatch.setattr(glob_automaton, "WORDS_PER_STEP", words_per_step)
    rng = random.Random(0)
    # Repeat a single letter so that a bit carried between non-adjacent state words would cause a false match.
    patterns = [
        f"{rng.randrange(100)}/{'a' * rng.randrange(140)}{rng.choice(['', '', '*'])}"
        for _ in range(400)
    ]
    texts = [
        pattern.rstrip("*") + "a" * rng.choice([0, rng.randrange(70)])
        for pattern in patterns * 2
    ]
    regexes = [re.compile(pattern.replace("*", "a*")) for pattern in patterns]
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), NO_MATCH)
        for text in texts
    ]
    assert GlobAutomaton.of(patterns).first_matches(texts).tolist() == expected


def test_host_is_scanned_once_and_prunes_rules_for_its_paths(monkeypatch):
    rules = build_site_rules(block=[f"site{i}.example/" for i in range(1000, 3000)])
    automaton = GlobAutomaton.of([rule.glob for rule in rules])
    shapes = []
    original_read = GlobAutomaton._read
    monkeypatch.setattr(
        GlobAutomaton,
        "_read",
        lambda *args: shapes.append(args[1].shape) or original_read(*args),
    )
    assert set(
        automaton.first_matches(
            [f".www.site2345.example/{page}" for page in range(500)]
        )
    ) == {1345}
    (n_hosts, host_words), (n_paths, path_words) = shapes
    assert (
        (n_hosts, n_paths) == (1, 500)
        and path_words <= host_words <= 5
        and len(automaton.start) > 500
    )


@pytest.mark.parametrize("heads_per_choice", [1, 7])
def test_prefiltering_state_words_by_host_label_preserves_matches(
    monkeypatch, heads_per_choice
):
    monkeypatch.setattr(glob_automaton, "WORDS_PER_STEP", 100)
    monkeypatch.setattr(glob_automaton, "HEADS_PER_CHOICE", heads_per_choice)
    rng = random.Random(heads_per_choice)
    # Label separators as (glob, equivalent regex, sample strings that may or may not match).
    separators = [(".", r"\.", ["."])] * 5 + [
        (r"\.", r"\.", [".", "a"]),
        ("/", "/", ["/", "."]),
        ("?", "[^/]", [".", "a", "/"]),
        ("*.", r"[^/]*\.", [".", "a.", ".a."]),
        ("**", ".*", ["", "/", ".a/a."]),
        ("[./]", "[./]", [".", "/"]),
    ]
    patterns, regexes, texts = [], [], []
    for _ in range(400):
        template = "{}".join(
            [
                "",
                *("a" * rng.randrange(20) + str(rng.randrange(9)) for _ in range(3)),
                "",
            ]
        )
        glob_parts, regex_parts, samples = zip(*rng.choices(separators, k=4))
        patterns.append(template.format(*glob_parts))
        regexes.append(re.compile(template.format(*regex_parts)))
        texts.append(template.format(*map(rng.choice, samples)))
    expected = [
        next((i for i, regex in enumerate(regexes) if regex.fullmatch(text)), NO_MATCH)
        for text in texts
    ]
    assert (
        GlobAutomaton.of(patterns).first_matches(texts).tolist() == expected
        and 30 < expected.count(NO_MATCH) < 200
    )


def test_rejects_masks_too_large_to_broadcast(monkeypatch):
    monkeypatch.setattr(glob_automaton, "MAX_MASK_BYTES", 100)
    with pytest.raises(ValueError, match="several filters"):
        GlobAutomaton.of(["abcdefgh"])


def test_longest_site_match_takes_precedence_on_edge_case_urls(spark):
    allow = ["org/", "a.example.org/es/ok", "b*d.net"]
    block = ["example.org/es/", "net"]
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://org",
            "http://org/",
            "http://example.org?/es/",
        ),
        *(
            "HTTP://A.Example.ORG/es/ok#x",
            "http://example.org/ES/",
            "http://notexample.org/es/",
            "http://ÉX.org/\n",
        ),
        *(
            "http://x.com/.example.org/es/",
            "a://b://example.org/es/",
            "http://example.org:80/es/",
            "http://bad.net",
        ),
        *(
            "http://b*d.net/",
            "http://a.network/",
            "http://example.org/es/" + "long/" * 20_000,
        ),
    ] * 2
    url_filter = UrlFilter(build_site_rules(allow, block), otherwise=BLOCK)
    expected = [reference_site_verdict(url, allow, block) for url in urls]
    actual = url_filter.judge(make_pages_df(spark, urls)).orderBy("page_id").collect()
    assert [row[1:5] for row in actual] == [
        (*fields, verdict or BLOCK) for *fields, verdict in expected
    ]
    allowed_df = url_filter.keep(make_pages_df(spark, urls))
    assert allowed_df.columns == make_pages_df(spark, urls).columns
    assert sorted(row.page_id for row in allowed_df.collect()) == [
        i for i, row in enumerate(expected) if row[3] == "allow"
    ]
    assert url_filter.judge(make_pages_df(spark, [])).collect() == []


def test_blocks_unwanted_pages_without_false_positives(spark):
    blocked_urls = [
        None,
        "x://m.spam-farm.example/",
        "x://ads.example",
        "x://a.example/b/login?c",
        "x://a.example/b.zip",
    ]
    allowed_urls = [
        "x://roads.example/spam-recipes",
        "x://a.example/logins",
        "x://a.zip",
        "x://a.example/a.json",
    ]
    allowed_df = (
        UrlFilter(unwanted_page_rules())
        .keep(make_pages_df(spark, blocked_urls + allowed_urls))
        .orderBy("page_id")
    )
    assert [row.url for row in allowed_df.collect()] == allowed_urls
    with pytest.raises(ValueError, match="a verdict is"):
        Rule("deny", "**")


@pytest.mark.parametrize(
    ("host", "path", "expected"),
    [
        ("", "", "./"),
        ("name:word@a..example.:8080", "", ".a.example/"),
        ("[::1]:80", "/A//b/./c/../%44;id=1", ".[::1]/a/b/d"),
        ("%61.exam\tple", "/../x/%2e%2E/y/..", ".a.example/"),
        ("a.example\\@b.example", "/c\\d/.", ".a.example/@b.example/c/d/"),
        ("ＡＢ。example", "/%2541/%ff%", ".ab.example/%41/\ufffd%"),
        ("BÜCHER.example", "/%C3%89", ".xn--bcher-kva.example/é"),
        ("a.example%2F.b.example", "/", ".a.example%2f.b.example/"),
        ("é" * 100, "/", f".{'é' * 100}/"),
    ],
)
def test_url_variants_resolve_to_canonical_form(host, path, expected):
    assert resolved(host, path) == expected


def test_blocks_obfuscated_urls_unless_a_site_rule_matches(spark, tmp_path):
    obfuscated = [
        "x://me@casino.example:80",
        "x://c%61sino.example/",
        "x://a.example/%6Cogin",
        "x://:80/a",
    ]
    obfuscated += [
        "x://a.example/b.ZIP",
        "x://a.example/cart;id=7",
        "x://a.example\\login",
        "x://ａｄｓ。example",
    ]
    benign = [
        "x://a.example/login/../news",
        "x://my.casino.name@a.example/",
        "x://a.example/" + "../" * 50_000,
    ]
    urls = [*obfuscated, *benign, "x://casino.org/login", "x://example.org/es/"]
    make_pages_df(spark, urls).write.parquet(f"{tmp_path}/pages.parquet")
    actual = (
        queries.url_verdicts(spark, str(tmp_path))
        .orderBy("page_id")
        .select("rule", "verdict")
        .collect()
    )
    expected_without_site_rule = [(None, "block")] * len(obfuscated) + [
        (None, "allow")
    ] * len(benign)
    assert list(map(tuple, actual)) == [
        *expected_without_site_rule,
        ("org/", "allow"),
        ("example.org/es/", "block"),
    ]


def test_rules_table_is_sorted_by_priority_and_validated_before_collect(
    spark, monkeypatch
):
    def load_rules(*rows):
        rules_df = spark.createDataFrame(
            list(rows), "priority int, verdict string, glob string, name string"
        )
        return rules_from_table(with_conflicting_columns(rules_df))

    rows = [
        (2, "allow", "**/a", "top"),
        (1, "block", "**/b", None),
        (1, "allow", "**", "x"),
        (None, "block", "", None),
    ]
    assert (
        load_rules(*rows[::-1], *rows) == [Rule(*row[1:]) for row in rows]
        and load_rules() == []
    )
    with pytest.raises(InputError, match="3 URL rules lack"):
        load_rules(
            *rows,
            (1, "deny", "**", None),
            (1, None, "**", None),
            (1, "block", None, None),
        )
    monkeypatch.setattr("panelcast.llm.url_filter.MAX_RULE_BYTES", 20)
    with pytest.raises(InputError, match="several filters"):
        load_rules(*rows)


def test_url_verdicts_query_matches_reference_without_shuffle(spark, medium_tables):
    verdicts_df = queries.url_verdicts(spark, medium_tables)
    rows_by_page_id = {row.page_id: row for row in verdicts_df.collect()}
    for page in pq.read_table(f"{medium_tables}/pages.parquet").to_pylist():
        *expected, verdict = reference_site_verdict(
            page["url"], queries.ALLOWED_SITES, queries.BLOCKED_SITES
        )
        row = rows_by_page_id.pop(page["page_id"])
        assert row[1:5] == (*expected, verdict or ("block" if row.glob else "allow"))
    assert (
        not rows_by_page_id
        and "Exchange"
        not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    )
