"""Conversations as training text, with a mask of what to learn, that can always be read back.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The
rendered conversation is parsed again by the same strict grammar and compared
with its source.  Where they differ, because a role or text holds a control
string, those strings are escaped by a backslash behind their first character
(one more if there are some already), which makes every conversation read back
as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Those of this template, and those that common tokenizers give a meaning of their own.
CONTROL = (START, SEPARATOR, END, "<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
LEARNED_ROLES = ("assistant",)



def _behind_first(found: str) -> str:
    """Pattern for ``found`` between the first character of a control string and its rest, backslashes aside."""
    rest = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in sorted({c[0] for c in CONTROL})}
    return "|".join(rf"(?<={re.escape(first)}){found}(?=\\*(?:{others}))" for first, others in rest.items())


_CONTROL = "|".join(re.escape(c) for c in CONTROL)


def escape(text: Column) -> Column:
    """``text`` with a backslash more behind the first character of each control string."""
    return F.regexp_replace(text, _behind_first(""), r"\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, _behind_first(r"\\"), "")


def _pieces(turns: Column, learned: tuple[str, ...], change) -> Column:
    """Rendered turns as pieces of text, each either learned or not."""
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                piece(F.concat(F.lit(START), change(t["role"]), F.lit(SEPARATOR)), no),
                piece(change(t["text"]), t["role"].isin(*learned)),
                piece(F.lit(END), no),
            ),
        )
    )


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p["text"]), "")


def parse_conversation(formatted: Column) -> Column:
    """Turns (``role``, ``text``) of a formatted conversation; a turn that breaks the grammar is null."""
    blocks = F.split(formatted, re.escape(END), -1)

    def turn(block: Column) -> Column:
        head = F.substring_index(block, SEPARATOR, 1)
        role = F.substr(head, F.lit(len(START) + 1))
        text = F.substr(block, F.length(head) + len(SEPARATOR) + 1)
        right = block.startswith(START) & (F.length(head) < F.length(block)) & ~role.rlike(_CONTROL) & ~text.rlike(_CONTROL)
        return F.when(right, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turn)


def format_conversations(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: tuple[str, ...] = LEARNED_ROLES
) -> DataFrame:
    """One row per conversation: its identifier, ``formatted`` text, and the same text as ``pieces`` (``text``, ``loss``).

    ``loss`` marks the texts of ``learned`` roles.  Turns go by ``turn``, those
    without a number first, ties by role and then text; repeated rows are
    repeated turns.  A null role or text counts as empty, and rows with a null
    conversation form one of their own.  Other columns play no part.
    """
    empty = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit(""))
    turns = F.array_sort(F.collect_list(F.struct(F.coalesce(F.col(f"`{turn}`"), F.lit(float("-inf"))).alias("turn"), empty(role).alias("role"), empty(text).alias("text"))))
    grouped = rows.groupBy(F.col(f"`{conversation}`").alias(conversation)).agg(turns.alias("turns"))
    source = grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    plain = source.withColumn("pieces", _pieces(F.col("turns"), learned, lambda c: c))
    same = parse_conversation(_joined(F.col("pieces"))).eqNullSafe(F.col("turns"))
    safe = plain.withColumn("pieces", F.when(same, F.col("pieces")).otherwise(_pieces(F.col("turns"), learned, escape)))
    return safe.select(conversation, _joined(F.col("pieces")).alias("formatted"), "pieces")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What formatted conversations hold, read back from them: number and digest of turns, length and digest of learned text."""
    turns, loss = F.col("turns"), F.col("loss")
    said = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    return formatted.select(conversation, "formatted", parse_conversation(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("loss")).select(
        conversation,
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
