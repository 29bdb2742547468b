"""Chat formatting by prefix-target expansion, using only built-in Spark expressions.

Every assistant turn becomes one example: all turns before it are the context, and only its own
text is trainable. A conversation is rendered once, and its examples are prefixes of that string.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lead,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

ASSISTANT = "assistant"

_ESCAPE = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``before_role`` + role + ``after_role`` + text + ``after_text``.

    When a delimiter or ``reserved`` string appears in a role or text, its first character is
    escaped as a numeric character reference, so content cannot inject a turn.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    after_text: str = "</s>\n"
    # Strings that common tokenizers turn into control tokens.
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def _controls(self) -> list[str]:
        markers = (self.before_role, self.after_role, self.after_text, *self.reserved)
        return [_ESCAPE, *(marker.strip() or marker for marker in markers)]

    def escape(self, text: Column) -> Column:
        for token in self._controls():
            text = replace(
                text, lit(token), lit(_to_character_reference(token[0]) + token[1:])
            )
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in reversed(
            dict.fromkeys(token[0] for token in self._controls())
        ):
            text = replace(
                text, lit(_to_character_reference(first_char)), lit(first_char)
            )
        return text

    def header(self, role: Column) -> Column:
        return concat(lit(self.before_role), self.escape(role), lit(self.after_role))

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of turns with their original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            turn_body = substr(turn, lit(len(self.before_role) + 1))
            role, text = (
                split_part(turn_body, lit(self.after_role), lit(n)) for n in (1, 2)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = split(formatted, rf"\Q{self.after_text}\E")
        return transform(array_remove(turns, ""), parse_turn)


def _to_character_reference(character: str) -> str:
    return f"{_ESCAPE}{ord(character)};"


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each conversation to ``formatted`` bytes, with its example boundaries in ``cuts``."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    formatted_turns = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        concat(
            template.header(role), template.escape(text), lit(template.after_text)
        ).alias("marked"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = formatted_turns.select(
        "conv_id",
        "marked",
        (col("role") == ASSISTANT).alias("trainable"),
        lead("role").over(turn_window).isNull().alias("is_last"),
        F.sum(length("marked")).over(cumulative_window).alias("chars"),
        F.sum(octet_length("marked")).over(cumulative_window).alias("bytes"),
    )
    loss_end = col("chars") - len(template.after_text)
    reply_start = (
        col("chars") - length("marked") + length(template.header(lit(ASSISTANT)))
    )
    boundary = struct(
        "bytes",
        when(col("trainable"), reply_start).otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        "trainable",
        "is_last",
    )
    sorted_turns = sort_array(collect_list(struct("bytes", "marked")))["marked"]
    return turns_with_offsets.groupBy("conv_id").agg(
        array_join(sorted_turns, "").cast("binary").alias("formatted"),
        sort_array(collect_list(when(expr("trainable OR is_last"), boundary))).alias(
            "cuts"
        ),
    )


def _generate_examples(conversations: DataFrame) -> DataFrame:
    """Generate the examples for shard ``share``, assigned round-robin across ``shares`` shards."""
    return (
        conversations.select("*", posexplode("cuts").alias("example", "cut"))
        .where("example % shares = share")
        .selectExpr(
            "conv_id",
            "example",
            "string(substring(formatted, 1, int(cut.bytes))) AS text",
            "cut.*",
        )
        .drop("bytes")
    )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    task_bytes: int = 128 * 2**20,
) -> DataFrame:
    """Expand ``turns`` (conv_id, turn, role, text) into one example per assistant turn.

    Returns ``conv_id``, ``example`` (zero-based), the formatted ``text``, its loss mask as the code
    point range [``loss_start``, ``loss_end``), ``trainable`` and ``is_last``. To preserve every
    turn, a conversation that does not end with an assistant turn gets a final example with an empty
    mask; filter on ``trainable`` for training.

    Null roles and texts become empty strings. Turns are sorted by turn number (nulls last), then by
    role and text. Duplicate rows are kept as separate turns, and rows with a null ID form one
    conversation. Other columns are ignored. The last example contains the whole conversation, which
    must therefore fit in a row. If a conversation's examples exceed ``task_bytes``, they are sharded
    across multiple tasks.
    """
    expanded_bytes = aggregate(
        "cuts.bytes", lit(0).cast("long"), lambda acc, x: acc + x
    )
    conversations = _render_conversations(turns, template).withColumn(
        "shares", least(ceil(expanded_bytes / task_bytes), size("cuts"))
    )
    unsharded_df = conversations.where("shares = 1").withColumn("share", lit(0))
    sharded_df = (
        conversations.where("shares > 1")
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .repartition(
            int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "conv_id",
            "share",
        )
    )
    return _generate_examples(unsharded_df).unionByName(_generate_examples(sharded_df))


def compute_conversation_digests(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and compute digests to verify that formatting round-trips.

    Returns, per ``conv_id``: ``n_turns`` and ``turns_sha256`` (over each turn's role and text, both
    newline-terminated) parsed from the last example; ``loss_chars`` and ``loss_sha256`` of the
    unescaped text in all loss masks; and the total ``formatted_chars`` and ``n_examples``.
    """
    loss_text = expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))")
    parsed_examples = examples.select(
        "conv_id",
        "example",
        length("text").alias("chars"),
        template.unescape(loss_text).alias("reply"),
        when(col("is_last"), template.parse(col("text"))).alias("turns"),
    )
    lines = transform(
        "turns", lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    replies = array_join(
        sort_array(collect_list(struct("example", "reply")))["reply"], ""
    )
    return parsed_examples.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        length(replies).cast("long").alias("loss_chars"),
        sha2(replies, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
