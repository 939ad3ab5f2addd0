"""Format conversations as training windows within a token budget.

Turns are added up until the budget is reached; a window always ends between turns. Each
window begins with the conversation's system turn, if there is one, and repeats a few of
the turns before it as history. The loss mask covers what the assistant says, once: in
the window where a turn is new, never where it is repeated.

    <|turn|>role<|text|>what is said<|end|>

Control strings inside roles and texts get a backslash, ``<|`` becoming ``<\\|``, and lose
it when read back; text that holds such escapes already gets one more.

Turns are ordered by number, null first, then by role and text. A null role or text is
empty. A turn longer than the budget has a window of its own. Rows are read in order and
only a window is held at a time, however long a conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_BUDGET = 512
HISTORY_TOKENS = 128

_WINDOW = "conv_id long, window long, text string, repeated int, loss array<struct<start: long, end: long>>"
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str, int]], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window, and where the assistant's new turns stand in it."""
    text, loss = "", []
    for i, (role, said, _) in enumerate(turns):
        text += f"<|turn|>{escape(role)}<|text|>"
        start = len(text)
        text += escape(said)
        if role == "assistant" and i >= repeated:
            loss.append({"start": start, "end": len(text)})
        text += "<|end|>"
    return text, loss


def spans(turns: Iterator[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple[list, int]]:
    """Turn-aligned windows of (role, text, tokens), each with how many turns it repeats."""
    system: list[tuple[str, str, int]] = []
    window: list[tuple[str, str, int]] = []
    repeated = used = 0
    for number, turn in enumerate(turns):
        if len(window) > repeated and used + turn[2] > budget:
            yield window, repeated
            room = min(history, budget - sum(t[2] for t in system) - turn[2])
            again: list[tuple[str, str, int]] = []
            for old in reversed(window[len(system):]):
                room -= old[2]
                if room < 0:
                    break
                again.insert(0, old)
            window = system + again
            repeated, used = len(window), sum(t[2] for t in window)
        if number == 0 and turn[0] == "system":
            system = [turn]
        window.append(turn)
        used += turn[2]
    if window:
        yield window, repeated


def _rows(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[batch[c] for c in columns])


def _frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 1000:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def windows(conversations: DataFrame, budget: int = TOKEN_BUDGET, history: int = HISTORY_TOKENS) -> DataFrame:
    """Windows of ``conversations`` (conv_id, turn, role, text): text, repeated turns and loss mask.

    Tokens are estimated as words and single marks.
    """
    tokens = F.regexp_count("text", F.lit(r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("tokens", tokens)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def made() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches, ["conv_id", "role", "text", "tokens"]), itemgetter(0)):
                for number, (window, repeated) in enumerate(spans((t[1:] for t in own), budget, history)):
                    text, loss = render(window, repeated)
                    yield conv_id, number, text, repeated, loss

        return _frames(made(), ["conv_id", "window", "text", "repeated", "loss"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(write, _WINDOW)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of each conversation as its windows hold it.

    ``turns_sha256`` covers role, line end, text, line end of every turn; ``loss_sha256``
    and ``loss_chars`` all text under the mask; ``formatted_chars`` the windows.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def digests() -> Iterator[tuple]:
            for conv_id, own in groupby(_rows(batches, ["conv_id", "text", "repeated", "loss"]), itemgetter(0)):
                turns, masked = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                for _, text, repeated, loss in own:
                    chars += len(text)
                    for role, said in _TURN.findall(text)[repeated:]:
                        n_turns += 1
                        turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "replace"))
                    for span in loss:
                        said = unescape(text[span["start"] : span["end"]])
                        loss_chars += len(said)
                        masked.update(said.encode("utf-8", "replace"))
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, masked.hexdigest(), chars

        return _frames(digests(), ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
