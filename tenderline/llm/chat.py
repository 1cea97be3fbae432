"""Convert each conversation into one training example per participant.

In a participant's example, their own turns take the assistant role and are the only ones included in
the loss. All other participants are rendered as named users, and system turns keep their role. Only
DataFrame operations are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.llm.frames import text_or_empty
from tenderline.operators.sequences import Sequencer, apply_in_sequence
from tenderline.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from tenderline.sources.scratch import materialize

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
TURN_ORDER = ("is_last", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Markup used to render a turn, ChatML by default. `user` contains one `%s` for the speaker's name.

    Any `marker` in a text or name is replaced with `escaped`, so content cannot inject a forged turn.
    """

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    marker: str = "<|"
    escaped: str = "< |"


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_segment: int = 2048,
) -> DataFrame:
    """Render each conversation once per participant. `turns` must have `conv_id`, `turn` and `text`.

    Every participant gets the full conversation. To bound row size and task memory, a conversation of
    more than `turns_per_segment` turns is split into numbered segments. Concatenating their texts and
    masks in order reproduces the full rendering exactly; segments are not standalone examples.

    Turns are ordered by number, nulls last, with ties broken by speaker and text. Duplicate rows are
    dropped. A null text is an empty turn, a null or blank speaker becomes "unknown", and turns with a null
    `conv_id` form one conversation. A system-only conversation is rendered once, with a null perspective.
    Empty input returns no rows, and other columns are ignored.

    Returns:
        `conv_id`; the participant as `perspective`; the zero-based `segment` out of `n_segments`, with its
        `first_turn`, `last_turn` and `n_turns`; the rendered `text`; `turn_mask`, whether each turn is
        included in the loss; and `loss_spans`, the [`start`, `end`) character ranges covering those turns'
        texts and end markers.
    """
    speaker_name = F.trim(
        F.regexp_replace(
            _escape_marker(F.col(speaker_col).cast("string"), template), r"\s+", " "
        )
    )
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("is_last"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.nullif(speaker_name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        _escape_marker(text_or_empty(), template).alias("text"),
    )
    turn_counts = normalized.groupBy("conversation").count()
    long_convs = materialize(
        turn_counts.where(F.col("count") > turns_per_segment).drop("count"),
        "conversations",
    )
    hot_keys = find_hot_keys(normalized, "conversation")
    views = _build_full_views(
        salted_lookup_join(
            normalized, long_convs, "conversation", "left_anti", hot_keys
        )
    )
    if not long_convs.isEmpty():
        long_conv_turns = materialize(
            salted_lookup_join(
                normalized, long_convs, "conversation", "left_semi", hot_keys
            ).distinct(),
            "turns",
        )
        views = views.unionByName(
            _build_segmented_views(long_conv_turns, turns_per_segment, hot_keys)
        )

    end_marker = F.lit(template.end)
    prefix = F.when(F.col("segment") > 0, template.separator).otherwise("")
    rendered = F.transform(
        "turns",
        lambda turn: F.concat(_render_header(turn, template), turn["text"], end_marker),
    )
    return views.select(
        "conversation.conv_id",
        "perspective",
        "segment",
        "n_segments",
        *named(
            first_turn=F.array_min("turns.turn"), last_turn=F.array_max("turns.turn")
        ),
        F.size("turns").alias("n_turns"),
        F.concat(prefix, F.array_join(rendered, template.separator)).alias("text"),
        F.transform("turns", _is_own_turn).alias("turn_mask"),
        _loss_spans(F.length(prefix), template).alias("loss_spans"),
    )


def _build_full_views(turns: DataFrame) -> DataFrame:
    """Collect each conversation's sorted turns into one row per `perspective`."""
    participants = F.array_remove(F.array_distinct("turns.speaker"), SYSTEM_SPEAKER)
    view_cols = named(
        segment=F.lit(0), n_segments=F.lit(1), perspective=F.explode_outer(participants)
    )
    return (
        turns.groupBy("conversation")
        .agg(_collect_sorted_turns())
        .select("*", *view_cols)
    )


def _build_segmented_views(
    turns: DataFrame, turns_per_segment: int, hot_keys: HotKeys
) -> DataFrame:
    """Like `_build_full_views`, but split by turn rank. Participants also get segments they have no turns in."""

    def add_rank(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        return sequencer.walk(df, position="rank")

    ranked = apply_in_sequence(turns, ["conversation"], TURN_ORDER, add_rank, hot_keys)
    segment = F.expr(f"(rank - 1) DIV {turns_per_segment}").alias("segment")
    segments = ranked.groupBy("conversation", segment).agg(_collect_sorted_turns())

    segment_counts = turns.groupBy("conversation").agg(
        F.ceil(F.count("*") / turns_per_segment).alias("n_segments")
    )
    speakers = turns.where(F.col("speaker") != SYSTEM_SPEAKER).selectExpr(
        "conversation", "speaker AS perspective"
    )
    views = segment_counts.join(speakers.distinct(), "conversation", "left")
    segment_views = views.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.col("n_segments") - 1))
    )
    return segments.join(segment_views.hint("merge"), ["conversation", "segment"])


def _collect_sorted_turns() -> Column:
    return F.sort_array(F.collect_set(F.struct(*TURN_ORDER))).alias("turns")


def _escape_marker(text: Column, template: ChatTemplate) -> Column:
    return F.replace(text, F.lit(template.marker), F.lit(template.escaped))


def _is_own_turn(turn: Column) -> Column:
    return turn["speaker"].eqNullSafe(F.col("perspective"))


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return (
        F.when(turn["speaker"] == SYSTEM_SPEAKER, template.system)
        .when(_is_own_turn(turn), template.assistant)
        .otherwise(F.format_string(template.user, turn["speaker"]))
    )


def _loss_spans(offset: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["place"] + F.length(_render_header(turn, template))
        end = start + F.length(turn["text"]) + len(template.end)
        extended_spans = F.array_append(
            acc["spans"], F.struct(named(start=start, end=end))
        )
        spans = F.when(_is_own_turn(turn), extended_spans).otherwise(acc["spans"])
        return F.struct(named(place=end + len(template.separator), spans=spans))

    initial = F.struct(
        named(place=offset, spans=F.array().cast("array<struct<start: int, end: int>>"))
    )
    return F.aggregate("turns", initial, accumulate_spans, lambda acc: acc["spans"])
