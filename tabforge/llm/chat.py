"""Chat formatting: conversations as training text with a loss mask.

The template marks turns with control strings and escapes the same strings
inside texts, so a formatted conversation can be read back exactly.
Neighbouring turns of one role share a block.  The result keeps the text as
segments that are either all under the loss (assistant texts) or all not;
joined, they are the formatted conversation.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
SAME_ROLE = "<|im_next|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Double every backslash and put one into "<|", which opens all control strings."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def escape_role(role: Column) -> Column:
    """Like ``escape``; a line break, which ends the role, is written with a backslash as well."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``conv_id, segments``: each conversation as an array of ``text`` and ``loss``.

    Turns are ordered by number, then role, then text, so repeated rows stay
    and ties have one order; a NULL number comes first.  A NULL text or role
    is empty.  Rows whose conversation is NULL form one conversation.  One
    conversation is one output row, so it has to fit one.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_column).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turn_at = lambda i: F.get(F.col("turns"), i)

    def segments(now: Column, i: Column) -> Column:
        merged = F.coalesce(turn_at(i - 1)["role"] == now["role"], F.lit(False))
        opening = F.when(merged, SAME_ROLE).otherwise(
            F.concat(F.when(i > 0, TURN_END).otherwise(""), F.lit(TURN_START), escape_role(now["role"]), F.lit("\n")))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(now["text"]).alias("text"), (now["role"] == LEARNED_ROLE).alias("loss")))

    end = F.array(F.struct(F.lit(TURN_END).alias("text"), F.lit(False).alias("loss")))
    return sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", segments)), end).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """Turns, as an array of ``role`` and ``text``, read back from a formatted conversation."""
    blocks = F.filter(F.split(formatted, "<\\|im_end\\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.char_length(role) + 2), "<\\|im_next\\|>")
        name = unescape_role(F.substr(role, F.lit(len(TURN_START) + 1)))
        return F.transform(texts, lambda t: F.struct(name.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digest(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 sums of the turns and the learned text, all read back from ``segments``."""
    df = formatted.withColumn("formatted", formatted_text(F.col("segments")))
    df = df.withColumn("parsed", parse_turns(F.col("formatted"))).withColumn("learned", learned_text(F.col("segments")))
    said = F.array_join(F.transform("parsed", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return df.select("conv_id", F.size("parsed").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                     F.char_length("learned").cast("long").alias("loss_chars"),
                     F.sha2("learned", 256).alias("loss_sha256"),
                     F.char_length("formatted").cast("long").alias("formatted_chars"))
