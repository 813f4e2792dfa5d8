"""Chat conversations as training text, with a mask of what the loss counts.

A conversation becomes ``<|im_start|>role<|im_sep|>text<|im_end|>`` blocks, one
for each run of turns by the same role; ``<|im_part|>`` stands between the
turns of a run. Control strings that occur inside roles and texts, of this
template or of other common ones, get a backslash after their first character.
One that has backslashes there gets one more, so the texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, ROLE_END, PART, END = "<|im_start|>", "<|im_sep|>", "<|im_part|>", "<|im_end|>\n"
#: What follows the first character of a control string.
_REST = r"(?=\||/?s>|/?SYS>>|/?INST\])"


def escaped(text) -> F.Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text) -> F.Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2")


def formatted_chats(turns: DataFrame, learned_role: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``id_col``, ``formatted`` and ``loss_spans`` (start, chars) for each conversation.

    Spans are places in code points; they cover each text of ``learned_role``
    in order, without control strings. Turns are ordered by number, then role
    and text; null numbers come first, null roles and texts are empty. Rows with
    a null id form one conversation. A conversation is one row of the result,
    so it has to fit into memory; conversations never meet.
    """
    one = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def piece(turn, i):
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.when(before == turn["role"], F.lit(PART)).otherwise(F.concat(F.lit(START), escaped(turn["role"]), F.lit(ROLE_END)))
        closing = F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END))
        return F.struct(opening.alias("opening"), escaped(turn["text"]).alias("text"), closing.alias("closing"), (turn["role"] == learned_role).alias("learned"))

    def extend(state, part):
        start = state["end"] + F.length(part["opening"])
        size = F.length(part["text"])
        span = F.array(F.struct(start.cast("long").alias("start"), size.cast("long").alias("chars")))
        return F.struct((start + size + F.length(part["closing"])).cast("long").alias("end"),
                        F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).cast("long").alias("end"), F.array().cast("array<struct<start:bigint,chars:bigint>>").alias("spans"))
    pieces = chats.select("id", F.transform("turns", piece).alias("pieces"))
    return pieces.select(
        F.col("id").alias(id_col),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["text"], p["closing"])), "").alias("formatted"),
        F.aggregate("pieces", empty, extend)["spans"].alias("loss_spans"))


def parsed_turns(formatted) -> F.Column:
    """The turns (role, text) of a formatted conversation."""
    def turns(block):
        role = F.substring_index(F.substring_index(block, ROLE_END, 1), START, -1)
        texts = F.split(F.substring_index(block, ROLE_END, -1), r"<\|im_part\|>", -1)
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def learned_texts(formatted, spans) -> F.Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["chars"].cast("int"))))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: sizes and digests of all turns and of what is learned."""
    read_back = formatted_chats(turns).select("conv_id", "formatted", parsed_turns(F.col("formatted")).alias("turns"),
                                              F.array_join(learned_texts(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                            F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
