"""Chat conversations formatted as training windows of limited length.

A conversation becomes one or more windows of whole turns.  Prefix sums of the
turns' token counts say how many turns fit.  Every window but the first starts with
the conversation's system turn and with a few turns of history, which are repeated
for context and masked: each assistant text is a training target exactly once.

Conversations are cut into blocks by turn number, and each block is formatted on its
own, with copies of the turns before it as history.  A conversation of any length
is therefore spread over many tasks, and no task holds more than a block of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text import column

START, END = "<|im_start|>", "<|im_end|>\n"
BLOCK_TURNS, HISTORY_TURNS = 256, 8
MARK_TOKENS = 4  # of a turn's marks and role
WINDOW_SCHEMA = ("conv_id string, block long, window int, text string, repeated_turns int, n_tokens long,"
                 " loss array<struct<start:int,end:int>>")


def escape(text: str) -> str:
    """``text`` without any ``<|``, the start of a control string: a backslash goes between the two."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _head(role: str) -> str:
    return START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


def read_turns(window: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a formatted window, as they were before formatting."""
    turns = []
    for part in window.split(START)[1:]:
        role, text = part.removesuffix(END).split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        turns.append((role, unescape(text)))
    return turns


def spans(tokens: list[int], budget: int, history: int, system: int | None = None,
          first: int = 0, own: int = 0) -> list[tuple[bool, int, int, int]]:
    """Windows over the turns from ``own`` on, as ``adds_system, history_start, start, end``.

    ``tokens`` are counts by turn; those from ``first`` up to ``own`` serve as history only.
    ``system`` is the place of the system turn.  Windows that start after it and whose
    history doesn't reach back to it add it, unless it and the next turn exceed the budget.
    A turn that alone exceeds the budget gets a window of its own.
    """
    total = np.concatenate([[0], np.cumsum(tokens)])
    found, start = [], own
    while start < len(tokens):
        adds = system is not None and system < start and tokens[system] + tokens[start] <= budget
        room = budget - (tokens[system] if adds else 0)
        back = np.searchsorted(total, [total[start] - history, total[start + 1] - room]).max()  # history gives way to the next turn
        back = min(max(int(back), first), start)
        end = max(int(np.searchsorted(total, total[back] + room, "right")) - 1, start + 1)
        found.append((adds and not first <= back <= system, back, start, end))
        start = end
    return found


def format_windows(conversations: DataFrame, tokenizer: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """Windows of ``conversations`` (``conv_id, turn, role, text``) of at most ``budget`` tokens.

    ``tokenizer`` is the path of a SentencePiece model, whose tokens are counted.  Each
    row has the formatted ``text``; ``repeated_turns``, how many of its first turns are
    repeated; and ``loss``, the places of the characters to learn from: the assistant
    texts that are not repeated.  ``block, window`` order a conversation's windows.

    The system turn is the conversation's first one with that role.  All later windows
    hold it, except where it and a single turn exceed the budget together.  Only a turn
    that alone exceeds the budget makes a window longer than that.  A window also ends
    where a block of 256 turn numbers does, and history there is at most 8 turn numbers long.

    Turns are ordered by ``turn``, then role and text; null turns come first.  Null
    roles and texts count as empty.  Repeated rows are turns of their own, and rows
    with a null ``conv_id`` are one conversation.  Other columns are ignored.
    """
    c = lambda name: column(conversations, name)
    text, role = F.coalesce(c("text"), F.lit("")), F.coalesce(c("role"), F.lit(""))
    block = F.floor(F.greatest(F.coalesce(c("turn"), F.lit(0)), F.lit(0)) / BLOCK_TURNS)
    # Ids travel as text: beside a null, pandas would round large numbers.
    turns = conversations.select(c("conv_id").cast("long").cast("string").alias("conv_id"), block.alias("block"), F.lit(2).alias("part"),
                                 c("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    history_rows = turns.filter(F.col("turn") % BLOCK_TURNS >= BLOCK_TURNS - HISTORY_TURNS).withColumn("block", F.col("block") + 1)
    later = turns.filter("block > 0").select("conv_id", "block").distinct()
    system = turns.filter("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("block", "turn", "text")).alias("s"))
    system = later.join(system, later["conv_id"].eqNullSafe(system["conv_id"]) & (F.col("s.block") < later["block"])).select(
        later["conv_id"], later["block"], F.lit(0).alias("part"), "s.turn", F.lit("system").alias("role"), "s.text")
    rows = turns.union(history_rows.withColumn("part", F.lit(1))).union(system)
    rows = rows.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "part", "turn", "role", "text")

    with open(tokenizer, "rb") as file:
        model = file.read()

    def form(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for group in _groups(batches, ["conv_id", "block"]):
            yield pd.DataFrame(_windows(group, pieces, budget, history), columns=[f.split()[0] for f in WINDOW_SCHEMA.split(", ")[:6]] + ["loss"])

    return rows.mapInPandas(form, WINDOW_SCHEMA).withColumn("conv_id", F.col("conv_id").cast("long"))


def _groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[list]:
    """Runs of rows with equal keys, across batches; holds one run at a time."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, group in groupby(rows, key=lambda row: tuple(None if pd.isna(getattr(row, k)) else getattr(row, k) for k in by)):
        yield list(group)


def _windows(rows: list, pieces, budget: int, history: int) -> list[tuple]:
    first = int(rows[0].part == 0)  # a copy of the system turn comes before the history
    if first:  # the history may hold that turn, too
        again = [i for i, row in enumerate(rows) if row.part == 1 and row[3:] == rows[0][3:]]
        rows = [row for i, row in enumerate(rows) if i not in again[:1]]
    own = sum(row.part < 2 for row in rows)  # rows before this one are copies from earlier blocks
    if own == len(rows):
        return []
    tokens = [len(ids) + MARK_TOKENS for ids in pieces.encode([row.text for row in rows], num_threads=1)]
    system = next((i for i, row in enumerate(rows) if row.role == "system"), None)
    out = []
    for adds_system, back, start, end in spans(tokens, budget, history, system, first, own):
        shown = [system] * adds_system + list(range(back, end))
        text, loss, at = [], [], 0
        for i in shown:
            head, body = _head(rows[i].role), escape(rows[i].text)
            if i >= start and rows[i].role == "assistant":
                loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
            text.append(head + body + END)
            at += len(text[-1])
        repeated = sum(i < start for i in shown)
        out.append((rows[0].conv_id, rows[0].block, len(out), "".join(text), repeated, sum(tokens[i] for i in shown), loss))
    return out
