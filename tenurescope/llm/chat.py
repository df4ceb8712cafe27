"""Chat formatting by prefix-target expansion: one training example per assistant turn."""

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurescope.llm.frames import let


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `turn_start` + role + `role_end` + text + `turn_end`.

    If a role or text contains one of these delimiters or a `reserved` string, that string's first
    character is escaped as a numeric character reference: `</s>` becomes `&#60;/s>`. `&#` is
    escaped the same way, so content cannot inject a turn and escaping is always reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d][^&]*", string) for string in self.control_strings
        ):
            raise ValueError(
                "A control string may not hold & or begin with #, ; or a digit."
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """Delimiters and reserved strings that must not appear in a formatted role or text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text with no control string left in it."""
        for first_char, suffixes in self._rests_by_first().items():
            pattern = f"{re.escape(first_char)}(?={'|'.join(map(re.escape, suffixes))})"
            text = F.regexp_replace(text, pattern, f"&#{ord(first_char)};")
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        for first_char in reversed(self._rests_by_first()):
            text = F.replace(text, F.lit(f"&#{ord(first_char)};"), F.lit(first_char))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (`role`, `text`) structs."""

        def parse_turn(parts: Column) -> Column:
            text = self.unescape(
                F.left(parts[1], F.length(parts[1]) - len(self.turn_end))
            )
            return F.struct(self.unescape(parts[0]).alias("role"), text.alias("text"))

        raw_turns = F.filter(
            F.split(formatted, re.escape(self.turn_start)), lambda _, i: i > 0
        )
        return F.transform(
            raw_turns,
            lambda raw_turn: let(
                F.split(raw_turn, re.escape(self.role_end), 2), parse_turn
            ),
        )

    def _rests_by_first(self) -> dict[str, list[str]]:
        suffixes_by_first_char = defaultdict(list)
        for string in ("&#", *self.control_strings):
            suffixes_by_first_char[string[0]].append(string[1:])
        return suffixes_by_first_char


def expand_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per `target_role` turn, consisting of all preceding turns and that reply.

    Expects columns `conv_id`, `turn`, `role` and `text`. Returns `conv_id`, the example's
    `n_turns`, its formatted `text`, the loss mask [`loss_start`, `loss_end`) as zero-based code
    point offsets covering only the reply text, and `is_whole`, which is true if the example spans
    the full conversation. With `keep_unanswered`, a conversation that does not end in a reply gets
    a final example with an empty mask, so no turn is lost.

    Turns are ordered by `turn`, nulls last, with ties broken by role and then text. A null role or
    text is treated as an empty string. Duplicate rows count as separate turns. Rows with a null
    `conv_id` form a single conversation. Other columns are ignored, and empty input yields empty
    output. Examples are never truncated, so each conversation must fit in one row. Each turn is
    shuffled only once; prefixes are sliced from the transcript one at a time after the shuffle.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_header = F.concat(F.lit(template.turn_start), template.escape(F.col("role")))
    rendered_df = (
        turns_df.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .withColumn("body", template.escape(F.col("text")))
        .withColumn("piece", F.concat(turn_header, F.lit(template.role_end), "body"))
        .withColumn("piece", F.concat("piece", F.lit(template.turn_end)))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = rendered_df.select(
        "conv_id",
        "piece",
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length("piece")).over(cumulative_window).cast("int").alias("length"),
        F.when(F.col("role") == target_role, F.length("body")).alias("reply_length"),
    )
    conversations_df = offsets_df.groupBy("conv_id").agg(
        F.concat_ws(
            "", F.sort_array(F.collect_list(F.struct("n_turns", "piece"))).piece
        ).alias("transcript"),
        F.collect_list(F.struct("n_turns", "length", "reply_length")).alias("cuts"),
        F.count("*").alias("all_turns"),
    )
    is_full_conversation = F.col("n_turns") == F.col("all_turns")
    loss_end = F.col("length") - len(template.turn_end)
    return (
        conversations_df.select("conv_id", "transcript", "all_turns", F.inline("cuts"))
        .filter(
            F.col("reply_length").isNotNull()
            | (is_full_conversation & F.lit(keep_unanswered))
        )
        .select(
            "conv_id",
            "n_turns",
            F.left("transcript", "length").alias("text"),
            (loss_end - F.coalesce("reply_length", F.lit(0))).alias("loss_start"),
            loss_end.alias("loss_end"),
            is_full_conversation.alias("is_whole"),
        )
    )


def compute_conversation_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Expand conversations and compute checksums from the examples to verify a lossless round trip.

    Returns, per `conv_id`: `n_turns` and `turns_sha256` for the turns parsed from the
    full-conversation example (each serialized as role, newline, text, newline); `loss_chars` and
    `loss_sha256` for the unescaped text under all loss masks, in order; and `n_examples` with
    their total length in `formatted_chars`.
    """
    examples_df = expand_conversations(turns_df, template, keep_unanswered=True)
    text = F.col("text")
    loss_start = F.col("loss_start")
    parsed_df = examples_df.select(
        "conv_id",
        "n_turns",
        F.length(text).alias("length"),
        template.unescape(
            text.substr(loss_start + 1, F.col("loss_end") - loss_start)
        ).alias("trained"),
        F.when(F.col("is_whole"), template.parse(text)).alias("turns"),
    )
    newline = F.lit("\n")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    loss_text = F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("n_turns", "trained"))).trained
    )
    return parsed_df.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(serialized_turns, ""), 256)).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("length").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
