"""Build training examples from multi-party dialogues by rendering each dialogue once per participant.

In a participant's view, their own messages get the assistant role and are the only ones included in the loss; other
participants are named users. Uses only native Spark SQL, and shuffles the text of an unsplit dialogue once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    least,
    lit,
    nullif,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from panelcast.llm.tables import sanitize_text
from panelcast.operators.joins import salted_join
from panelcast.operators.ranking import add_running_totals
from panelcast.workspace import checkpointed

UNKNOWN_SPEAKER = "unknown"
LAST_TURN = (1 << 63) - 1
MAX_BROADCAST_DIALOGUES = 100_000


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for rendering messages as ``<start><role>[ name=<speaker>]\\n<text><end>\\n``.

    Attributes:
        system_speakers: Speakers that give instructions but are not participants. Their role is always ``system``.
        turns_per_part: Maximum messages rendered per row, so that a long dialogue cannot exhaust a task's memory.
        standalone_parts: Render each part of a split dialogue as a self-contained example rather than a fragment.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speakers: tuple[str, ...] = ("system",)
    turns_per_part: int = 512
    standalone_parts: bool = False


def rotate_perspectives(
    messages: DataFrame,
    speaker_column: str = "role",
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Render each full dialogue from every participant's perspective, using ``conv_id``, ``turn``, speaker and ``text``.

    The output columns are ``conv_id``; ``from_turn``, the row's first turn, or null if all its turns are null;
    ``shard``; ``perspective``; ``n_messages``; the rendered ``text``; ``loss_spans``, the ``start`` and exclusive
    ``end`` code point offsets of each of the participant's messages, including the end marker; and
    ``n_trained_chars``, the total length of those spans.

    Each view is a single row with ``shard`` 0, unless the dialogue exceeds ``turns_per_part``. It is then split into
    parts whose texts, concatenated in ``shard`` order, reproduce the full view. Span offsets are relative to the part.

    With ``standalone_parts``, each later part is instead prefixed with all earlier system messages and the message
    just before it, as context excluded from the loss. A part is then rendered only for participants who speak in it.

    Null text is treated as empty, a null or blank speaker becomes ``unknown``, and null turns sort last. Ties within a
    turn are broken deterministically by content, and rows are deduplicated. Rows with a null ``conv_id`` are dropped.
    A dialogue with only system messages has no participants and produces no rows. Markers inside texts and names are
    escaped with a space to prevent turn injection. Extra columns are ignored, and each part must fit in task memory.
    """
    speaker_name = trim(regexp_replace(sanitize_text(speaker_column), r"(?U)\s+", " "))
    normalized = messages.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(LAST_TURN)).alias("turn"),
        when(speaker_name == "", UNKNOWN_SPEAKER)
        .otherwise(speaker_name)
        .alias("speaker"),
        sanitize_text().alias("text"),
    )
    assigned = _assign_parts(normalized, template)
    sorted_messages = sort_array(collect_set(struct("turn", "speaker", "text", "own")))
    from_turn = nullif(F.min(when(col("own"), col("turn"))), lit(LAST_TURN))
    parts = assigned.groupBy("part").agg(
        sorted_messages.alias("messages"), from_turn.alias("from_turn")
    )

    is_participant = ~col("speaker").isin(*template.system_speakers)
    perspective = col("speaker").alias("perspective")
    if template.standalone_parts:
        perspectives = (
            assigned.filter(is_participant & col("own"))
            .select("part", perspective)
            .distinct()
        )
    else:
        participants = (
            normalized.filter(is_participant).select("conv_id", perspective).distinct()
        )
        perspectives = salted_join(
            assigned.select("conv_id", "part").distinct(),
            participants,
            ["conv_id"],
            spread_by="part",
        )
    views = parts.join(perspectives, "part")

    segments = transform(
        "messages",
        lambda message: _render_segment(message, col("perspective"), template),
    )
    rendered = views.select(
        "part", "from_turn", "perspective", segments.alias("segments")
    )
    return rendered.select(
        "part.conv_id",
        "from_turn",
        "part.shard",
        "perspective",
        size("segments").alias("n_messages"),
        concat_ws("", "segments.text").alias("text"),
        _loss_spans(col("segments")).alias("loss_spans"),
        aggregate("segments.n_trained", lit(0), lambda acc, n: acc + n).alias(
            "n_trained_chars"
        ),
    )


def _assign_parts(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    """Assign each message to a ``part``, adding a copy with ``own`` false for each part that uses it as context."""

    def with_part(df: DataFrame, shard: Column, is_own: Column) -> DataFrame:
        part = struct("conv_id", shard.cast("long").alias("shard"))
        return df.select(*messages.columns, part.alias("part"), is_own.alias("own"))

    turns_per_part = template.turns_per_part
    long_ids = checkpointed(
        messages.groupBy("conv_id")
        .count()
        .filter(col("count") > turns_per_part)
        .select("conv_id")
    )
    n_long = long_ids.count()
    if not n_long:
        return with_part(messages, lit(0), lit(True))
    if n_long <= MAX_BROADCAST_DIALOGUES:
        long_ids = broadcast(long_ids)
    short_df = messages.join(long_ids, "conv_id", "left_anti")
    long_df = messages.join(long_ids, "conv_id", "left_semi").distinct()

    ranked = add_running_totals(
        long_df, ["turn", "speaker", "text"], {"rank": lit(1)}, group=["conv_id"]
    )
    rank = col("rank")
    own_shard, next_turn_shard, last_shard = (
        floor((pos - 1) / turns_per_part) for pos in (rank, rank + 1, col("rank_total"))
    )
    end_shard = when(
        col("speaker").isin(*template.system_speakers), last_shard
    ).otherwise(least(next_turn_shard, last_shard))
    exploded = ranked.withColumn(
        "shard",
        explode(
            sequence(own_shard, end_shard if template.standalone_parts else own_shard)
        ),
    )
    return with_part(short_df, lit(0), lit(True)).union(
        with_part(exploded, col("shard"), col("shard") == own_shard)
    )


def _render_segment(
    message: Column, perspective: Column, template: ChatTemplate
) -> Column:
    """Render a message's ``text`` for one view, and count the code points before its final newline to train on."""
    speaker = message["speaker"]
    role = (
        when(speaker == perspective, "assistant")
        .when(speaker.isin(*template.system_speakers), "system")
        .otherwise(concat(lit("user name="), _strip_markers(speaker, template)))
    )
    body = concat(_strip_markers(message["text"], template), lit(template.end))
    return struct(
        concat(lit(template.start), role, lit("\n"), body, lit("\n")).alias("text"),
        when((speaker == perspective) & message["own"], F.length(body))
        .otherwise(0)
        .alias("n_trained"),
    )


def _strip_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
    return text


def _loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = acc["length"] + F.length(segment["text"])
        span = struct(
            (length - 1 - segment["n_trained"]).alias("start"),
            (length - 1).alias("end"),
        )
        spans = when(
            segment["n_trained"] > 0, array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return struct(length.alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
