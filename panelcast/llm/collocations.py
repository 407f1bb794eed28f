"""The phrases of each language whose words belong together, such as names and set expressions.

Texts have A-Z in lower case and are split into pieces at ``. , ; : ! ?`` and line breaks, and those into words at
spaces and tabs. No phrase reaches across two pieces. The counts come from :mod:`suffix_trees`; scoring them is SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from panelcast.llm.suffix_trees import count_phrases
from panelcast.llm.tables import materialize, sanitize_text
from panelcast.operators.joins import salted_join
from panelcast.operators.ranking import add_running_totals

UNDETERMINED_LANG = "und"
# The score of a phrase whose two parts never occur without each other.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class PhraseSettings:
    """Which phrases are candidates, and how their counting is laid out.

    Attributes:
        max_words, min_count: A candidate has from two to this many words, and occurs at least this often.
        covered_percent: A candidate is dropped if one longer candidate accounts for this much of its occurrences.
        group_suffixes: The memory budget of a task, in suffixes of about 300 bytes each. Affects no result.
    """

    max_words: int = 4
    min_count: int = 30
    covered_percent: int = 80
    group_suffixes: int = 500_000


def find_collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings(), top: int | None = None
) -> DataFrame:
    """The candidates of each ``lang`` that no longer one covers, best first; all of them, or each language's ``top``.

    A phrase occurs ``a`` times, overlaps included. Cut in two, its parts occur ``l`` and ``r`` times, and ``score`` is
    their Dice coefficient in millionths, rounded down. The cut with the lowest score counts, of equals the first.
    ``rank`` goes by falling score, then falling ``a``, then ``phrase``; ``n`` counts all words of the language.

    A null text is empty and a null ``lang`` is ``und``. Every row counts, whatever its id and however often it is
    repeated; further columns are ignored, and an empty table gives no rows. One text must fit in a task.
    """
    lang = when(col("lang").isNull(), UNDETERMINED_LANG).otherwise(
        sanitize_text("lang")
    )
    corpus = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    counts = materialize(
        count_phrases(
            corpus, settings.max_words, settings.min_count, settings.group_suffixes
        ),
        "phrases",
    )
    candidates = counts.filter(col("phrase").contains(" ")).withColumnRenamed(
        "count", "a"
    )
    scored = materialize(
        _score_candidates(
            materialize(_drop_subsumed(candidates, settings), "candidates"), counts
        ),
        "collocations",
    )

    ranked = add_running_totals(
        scored, [desc("score"), desc("a"), "phrase"], {"rank": lit(1)}, ["lang"]
    )
    best = ranked if top is None else ranked.filter(col("rank") <= top)
    totals = counts.filter(col("phrase") == "").select("lang", col("count").alias("n"))
    return salted_join(best, totals, ["lang"], "rank").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _widen_count(name: str) -> Column:
    """A count in a type whose products do not overflow."""
    return col(name).cast("decimal(20, 0)")


def _drop_subsumed(candidates: DataFrame, settings: PhraseSettings) -> DataFrame:
    words = split("phrase", " ")
    inner = [
        when(
            size(words) >= max(start + length, length + 1),
            array_join(F.slice(words, start + 1, length), " "),
        )
        for length in range(2, settings.max_words)
        for start in range(settings.max_words - length + 1)
    ]
    covering = candidates.select(
        "lang",
        explode(array(*inner).cast("array<string>")).alias("phrase"),
        col("a").alias("longer"),
    )
    merged = candidates.unionByName(
        covering.dropna(subset="phrase"), allowMissingColumns=True
    )
    compared = merged.groupBy("lang", "phrase").agg(
        F.max("a").alias("a"), F.max("longer").alias("longer")
    )
    stands_alone = col("longer").isNull() | (
        100 * _widen_count("longer") < settings.covered_percent * _widen_count("a")
    )
    return compared.filter(stands_alone).drop("longer")


def _score_candidates(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r``. A common word is a part of very many phrases, so the joins are salted."""
    n_words = size(split("phrase", " "))
    cut = col("cut")
    cuts = candidates.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    sides = [
        struct(
            lit(side).alias("side"),
            array_join(F.slice(split("phrase", " "), *span), " ").alias("part"),
        )
        for side, span in {"l": (1, cut), "r": (cut + 1, n_words)}.items()
    ]
    parts = cuts.select("*", inline(array(*sides)))
    counted = salted_join(
        parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"], "phrase"
    )
    by_cut = (
        counted.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(
            *(
                F.max(when(col("side") == side, col("count"))).alias(side)
                for side in "lr"
            )
        )
    )
    score = call_function(
        "div", 2 * MAX_SCORE * _widen_count("a"), _widen_count("l") + _widen_count("r")
    )
    weakest = F.min(struct(score.alias("score"), cut, "l", "r"))
    return (
        by_cut.groupBy(*candidates.columns)
        .agg(weakest.alias("weakest"))
        .select(*candidates.columns, "weakest.*")
    )
