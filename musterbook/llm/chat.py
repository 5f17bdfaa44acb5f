"""Convert conversations into training examples, one per assistant reply.

Each turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
To prevent marker injection, a backslash is inserted after every ``<`` that precedes ``|`` or a
backslash, and roles are percent-encoded. Parsing an example reverses both encodings losslessly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    isnull,
    length,
    lit,
    nvl2,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from musterbook.operators.layout import spread_by

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_CLOSE = f"{TURN_END}\n"
_REPLY_OPEN = f"{TURN_START}assistant\n"

# Shard size in turns. Each task builds the examples that end within its shard of a conversation.
_TURNS_PER_TASK = 64


def escape(text: Column) -> Column:
    backslash_escaped = replace(text, lit("<\\"), lit("<\\\\"))
    return replace(backslash_escaped, lit("<|"), lit("<\\|"))


def unescape(text: Column) -> Column:
    return replace(text, lit("<\\"), lit("<"))


def expand_replies(
    conversations: DataFrame,
    keep_unanswered: bool = False,
    train_turn_end: bool = False,
) -> DataFrame:
    """Build one example per assistant turn from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    An example's ``text`` contains the first ``n_turns`` turns, ending with the reply. The loss mask
    is the zero-based character range ``[loss_start, loss_end)``, which covers the reply text and,
    with ``train_turn_end``, its end marker. ``is_whole`` is true if the example contains the entire
    conversation. With ``keep_unanswered``, a conversation that does not end in a reply also
    produces a full-length example, with an empty loss mask, so that no turn is lost.

    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    A null ``turn`` sorts last. Rows with the same ``turn`` are all kept, ordered by role and text.
    Other columns are ignored, and empty input returns no rows.

    Output size is quadratic in conversation length, so long conversations are sharded across tasks.
    Each task holds only the turns needed for its longest example.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    formatted = conversations.groupBy("conv_id").agg(
        transform(sorted_turns, _format_turn).alias("turns")
    )
    formatted = formatted.withColumn("total", size("turns"))

    extra_shard_starts = sequence(
        lit(_TURNS_PER_TASK + 1), "total", lit(_TURNS_PER_TASK)
    )
    long_conversations = formatted.filter(col("total") > _TURNS_PER_TASK)
    extra_shards = spread_by(
        _shard_turns(long_conversations, explode(extra_shard_starts)),
        ["conv_id", "first"],
    )
    shards = _shard_turns(formatted, lit(1)).unionByName(extra_shards)

    def is_reply(turn_number: Column) -> Column:
        return element_at("turns", turn_number).startswith(_REPLY_OPEN)

    def is_example_end(turn_number: Column) -> Column:
        return is_reply(turn_number) | (
            lit(keep_unanswered) & (turn_number == col("total"))
        )

    end_turns = F.filter(sequence("first", size("turns")), is_example_end)
    end_turn = col("n_turns")
    examples = shards.withColumn("n_turns", explode(end_turns)).select(
        "conv_id",
        end_turn.cast("bigint"),
        (end_turn == col("total")).alias("is_whole"),
        array_join(F.slice("turns", 1, end_turn), "").alias("text"),
        when(is_reply(end_turn), length(element_at("turns", end_turn))).alias(
            "reply_chars"
        ),
    )
    text_length = length("text").cast("bigint")
    start = text_length - col("reply_chars") + len(_REPLY_OPEN)
    end = text_length - len(_TURN_CLOSE) + (len(TURN_END) if train_turn_end else 0)
    loss_mask = {
        "loss_start": coalesce(start, text_length),
        "loss_end": nvl2("reply_chars", end, text_length),
    }
    return examples.withColumns(loss_mask).drop("reply_chars")


def parse_turns(text: Column) -> Column:
    """Parse an example into an array of turns with their original ``role`` and ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        body = unescape(substr(turn, length(header) + 2))
        return struct(role.alias("role"), body.alias("text"))

    return transform(array_remove(split(text, rf"\Q{_TURN_CLOSE}\E"), ""), parse_turn)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute checksums to reconcile examples built with ``keep_unanswered`` against their source.

    Returns one row per ``conv_id`` with ``n_turns`` and ``turns_sha256`` (role and text of every
    turn, each followed by a newline), ``loss_chars`` and ``loss_sha256`` (all text in the loss
    masks, in order and unescaped), the total ``formatted_chars``, and ``n_examples``.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    loss_text = substr(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed = examples.select(
        "conv_id",
        turns.alias("turns"),
        struct("n_turns", unescape(loss_text).alias("text")).alias("trained"),
        length("text").alias("chars"),
    )
    newline = lit("\n")
    plain_turns = transform(
        "turns", lambda t: concat(t["role"], newline, t["text"], newline)
    )
    summary = parsed.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(sha2(array_join(plain_turns, ""), 256)).alias("turns_sha256"),
        array_join(sort_array(collect_list("trained"))["text"], "").alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    return summary.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_turn(row: Column) -> Column:
    header = concat(lit(TURN_START), url_encode(row["role"]), lit("\n"))
    return concat(header, escape(row["text"]), lit(_TURN_CLOSE))


def _shard_turns(formatted: DataFrame, first_turn: Column) -> DataFrame:
    """Add the shard's ``first`` turn number and truncate ``turns`` to the prefix it needs."""
    turn_prefix = F.slice("turns", 1, col("first") + _TURNS_PER_TASK - 1)
    return formatted.withColumn("first", first_turn).withColumn("turns", turn_prefix)
