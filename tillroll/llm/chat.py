"""Build training examples from multi-party conversations, one per speaker.

Each conversation is rendered in ChatML once per speaker, with that speaker as the assistant and all
others as named users. Only the assistant's text is included in the loss. Uses only built-in Spark
functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import sanitize_text
from tillroll.operators.joins import broadcast_if_small, match
from tillroll.operators.ordering import running_totals
from tillroll.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

# Fixed overhead added to each turn's character count, so turns per part are also bounded.
TURN_SIZE = 256

_TURN_SORT_KEYS = ["unnumbered", "turn", "speaker", "text"]


def render_per_speaker(
    turns: DataFrame, speaker_col: str = "role", part_size: int = 1_000_000
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``text``) once per speaker.

    Returns ``conv_id``, ``assistant`` (the speaker in that role), ``part``, ``text``, ``turn_mask``
    (whether each turn is the assistant's), ``loss_spans`` (zero-based ``[start, end)`` character
    ranges covering the assistant's text and end marker) and ``n_loss_chars``.

    A conversation yields one row per speaker, as part 0, unless it exceeds ``part_size``. In that
    case each turn is assigned to the part it starts in, and concatenating the parts in order gives
    the full rendering.

    The ``system`` speaker keeps its role and gets no rows of its own, so system-only conversations
    produce no output. Null speakers become ``unknown``, null texts become empty, and rows with a
    null ``conv_id`` form one conversation. Turns are sorted by number (nulls last), speaker and
    text. Duplicate rows are preserved. ChatML markers inside a text don't affect the spans.
    """
    text = sanitize_text("text")
    turns = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN)).alias("speaker"),
        text.alias("text"),
        (F.length(text).cast("long") + TURN_SIZE).alias("size"),
    )
    conv_sizes = turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    large_conv_ids = materialize(
        conv_sizes.filter(F.col("size") > part_size).select("conv_id")
    )
    large_conv_ids = broadcast_if_small(large_conv_ids)

    small_convs = match(turns, large_conv_ids, "conv_id", "anti", scope=())
    parts = _group_turns_by_part(
        small_convs.withColumns({"part": F.lit(0).cast("long"), "copies": F.lit(1)})
    )
    examples = parts.withColumn(
        "assistant", F.explode(F.array_distinct("turns.speaker"))
    )
    if not large_conv_ids.isEmpty():
        large_convs = match(turns, large_conv_ids, "conv_id", "semi", scope=())
        speakers = large_convs.select(
            "conv_id", F.col("speaker").alias("assistant")
        ).distinct()
        parts = _group_turns_by_part(_assign_turns_to_parts(large_convs, part_size))
        examples = examples.unionByName(
            match(parts, speakers, "conv_id", "inner", scope=())
        )
    return _render(examples.filter(F.col("assistant") != SYSTEM))


def _assign_turns_to_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Return one row per distinct turn and ``part``, with its number of ``copies`` in that part."""
    turn_counts = turns.groupBy(*turns.columns).agg(F.count("*").alias("total"))
    turn_offsets = running_totals(
        turn_counts, ["conv_id"], _TURN_SORT_KEYS, before="size * total"
    )
    parts_expr = f"sequence(before div {part_size}, (before + size * (total - 1)) div {part_size})"

    def count_copies_before(part: str) -> Column:
        copies_expr = f"({part} * {part_size} - before + size - 1) div size"
        return F.expr(f"least(total, greatest(0, {copies_expr}))")

    return (
        turn_offsets.withColumn("part", F.explode(F.expr(parts_expr)))
        .withColumn(
            "copies",
            (count_copies_before("(part + 1)") - count_copies_before("part")).cast(
                "int"
            ),
        )
        .filter("copies > 0")
    )


def _group_turns_by_part(turns: DataFrame) -> DataFrame:
    """Return one row per conversation part, with a sorted ``turns`` array."""
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_KEYS, "copies")))
    expanded = F.flatten(
        F.transform(sorted_turns, lambda turn: F.array_repeat(turn, turn["copies"]))
    )
    return turns.groupBy("conv_id", "part").agg(expanded.alias("turns"))


def _is_assistant_turn(turn: Column) -> Column:
    return turn["speaker"] == F.col("assistant")


def _render_header(turn: Column) -> Column:
    """Render a turn's ChatML header.

    Whitespace and marker characters in the speaker name become ``_`` to prevent header injection.
    """
    user = F.concat(
        F.lit("user name="), F.regexp_replace(turn["speaker"], r"(?U)[\s<>|]", "_")
    )
    role = F.when(_is_assistant_turn(turn), "assistant").when(
        turn["speaker"] == SYSTEM, SYSTEM
    )
    return F.concat(F.lit(TURN_START), role.otherwise(user), F.lit("\n"))


def _render(examples: DataFrame) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        return F.concat(_render_header(turn), turn["text"], F.lit(f"{TURN_END}\n"))

    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("at"), spans.alias("spans"))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(_render_header(turn))
        end = start + F.length(turn["text"]) + len(TURN_END)
        spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return make_state(
            end + 1, F.when(_is_assistant_turn(turn), spans).otherwise(acc["spans"])
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start: int, end: int>>")
    )
    rendered = examples.select(
        "conv_id",
        "assistant",
        "part",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.transform("turns", _is_assistant_turn).alias("turn_mask"),
        F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
    num_loss_chars = F.aggregate(
        "loss_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return rendered.withColumn("n_loss_chars", num_loss_chars)
