"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed if it is empty, or has an optional system turn and then user
and assistant turns in alternation, the last one an assistant's. Edits and their costs:

    K  keep the turn                                     0
    R  give the turn the role user or assistant          1
    D  delete the turn                                   2
    I  insert an empty user or assistant turn            5

Blank turns and repeated ones must go. A turn whose text breaks off costs 5 more if it
stays. Of equally cheap repairs the one whose letters come first in ASCII order is taken.

The repair is an alignment with a four-state automaton, sped up by the method of the Four
Russians. What the rest of a conversation costs from each state is a vector of four
numbers. Less its smallest number, it takes few values, so the step over every vector and
every block of ``BLOCK`` turns is computed once and looked up from then on. The lookups run
from the last block to the first. Then each block is expanded backward into the vectors
between its turns, and these tell which edit comes first among the cheapest.

A role is known by its first letter, and roles that do not start with s, u or a cannot be
kept. The alignment reads one character a turn, so even a very long conversation takes no
more memory than the string of its edits. Texts are never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.turns import in_order

BLOCK = 3
CHANGE_ROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5

#: Turns of one conversation that are joined into one string before the strings are.
STRETCH = 4096

_WHITE = " \t\n\x0b\x0c\r"
_FAULTS = ("none", "truncated", "blank", "duplicate")
_INITIALS = "sua"
#: One letter for each fault and initial, other initials last.
_KINDS = "abcdefghijklmnop"

# States: nothing yet, after a system, user or assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a user or assistant turn; each state allows one of the two.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_END = (0, 2 * INSERT, INSERT, 0)


def with_faults(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, place and the first ``fault`` of each turn, or ``none``.

    ``blank``: nothing but white space. ``duplicate``: role and text stand earlier in the
    conversation. ``truncated``: the text does not end with a full stop, ``!`` or ``?``.
    """
    turns = in_order(conversations)
    said = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    seen = turns.groupBy("conv_id", said.alias("said")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeats = seen.where("n > 1").select("conv_id", "said", "first")
    text = F.rtrim("text", F.lit(_WHITE))
    fault = (
        F.when(text == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.substring(text, -1, 1).isin(".", "!", "?"), "truncated")
        .otherwise("none")
    )
    marked = turns.withColumn("said", said).join(repeats, ["conv_id", "said"], "left")
    return marked.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def _options(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn of this kind: letter, cost and the state after it."""
    fault, initial = _FAULTS[kind // 4], kind % 4
    yield "D", DELETE, state
    if fault in ("none", "truncated"):
        stays = BROKEN_OFF if fault == "truncated" else 0
        after = initial + 1
        if after == _NEXT[state] or (after == _SYSTEM and state == _NOTHING):
            yield "K", stays, after
        yield "R", stays + CHANGE_ROLE, _NEXT[state]


class Tables:
    """Normalised cost vectors, and the step over each kind of turn and each block of turns."""

    def __init__(self) -> None:
        self.vectors = [_END]
        known = {_END: 0}
        self.steps: list[list[tuple[int, int]]] = []
        while len(self.steps) < len(self.vectors):
            later = self.vectors[len(self.steps)]
            row = []
            for kind in range(len(_KINDS)):
                costs = [min(cost + later[after] for _, cost, after in _options(state, kind)) for state in range(4)]
                for _ in range(3):  # an insertion may follow another
                    costs = [min(costs[state], INSERT + costs[_NEXT[state]]) for state in range(4)]
                least = min(costs)
                vector = tuple(c - least for c in costs)
                if vector not in known:
                    known[vector] = len(self.vectors)
                    self.vectors.append(vector)
                row.append((known[vector], least))
            self.steps.append(row)
        self.blocks: list[dict[str, tuple[int, int]]] = [{} for _ in self.vectors]
        for kinds in product(range(len(_KINDS)), repeat=BLOCK):
            name = "".join(_KINDS[k] for k in kinds)
            for start in range(len(self.vectors)):
                vector, total = start, 0
                for kind in reversed(kinds):
                    vector, least = self.steps[vector][kind]
                    total += least
                self.blocks[start][name] = vector, total

    def edits(self, kinds: str) -> tuple[str, int]:
        """The letters of the best repair of a conversation, and its cost."""
        full = len(kinds) - len(kinds) % BLOCK
        vector = total = 0
        for kind in reversed(kinds[full:]):
            vector, least = self.steps[vector][ord(kind) - 97]
            total += least
        after = [vector]  # the vector behind each full block, last block first
        for start in range(full - BLOCK, -1, -BLOCK):
            vector, least = self.blocks[vector][kinds[start : start + BLOCK]]
            total += least
            after.append(vector)
        total += self.vectors[vector][_NOTHING]

        state, letters = _NOTHING, []
        after.pop()
        for start in range(0, len(kinds), BLOCK):
            block = [ord(k) - 97 for k in kinds[start : start + BLOCK]]
            between = [(after.pop() if after else 0, 0)]
            for kind in reversed(block):
                between.append(self.steps[between[-1][0]][kind])
            for kind in block:
                vector, least = between.pop()
                now, later = self.vectors[vector], self.vectors[between[-1][0]]
                state = self._edit(state, kind, now, later, least, letters)
        letters.append("I" * (_END[state] // INSERT))
        return "".join(letters), total

    @staticmethod
    def _edit(state: int, kind: int, now: tuple, later: tuple, least: int, letters: list[str]) -> int:
        while True:
            cheapest = {
                letter: after for letter, cost, after in _options(state, kind) if cost + later[after] == now[state] + least
            }
            if INSERT + now[_NEXT[state]] == now[state]:
                cheapest["I"] = _NEXT[state]
            letter = min(cheapest)
            letters.append(letter)
            state = cheapest[letter]
            if letter != "I":
                return state


@cache
def tables() -> Tables:
    return Tables()


def repairs(marked: DataFrame) -> DataFrame:
    """One row for each conversation of ``with_faults``: what is wrong, and the best repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow
    one another; ``cost`` and ``audit`` give the price and the letters of the edits.
    ``first_place`` and ``kinds`` tell ``repaired_turns`` what the letters refer to.
    """

    @F.pandas_udf("audit string, cost long")
    def align(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tables().edits(kinds) for kinds in conversations], columns=["audit", "cost"])

    initial = F.substring("role", 1, 1)
    role = F.coalesce(*[F.when(initial == c, F.lit(i)) for i, c in enumerate(_INITIALS)], F.lit(len(_INITIALS)))
    fault = F.coalesce(*[F.when(F.col("fault") == f, F.lit(i)) for i, f in enumerate(_FAULTS)])
    kind = F.substring(F.lit(_KINDS), fault * 4 + role + 1, F.lit(1))

    def joined(column: str, order: str):
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, column))), lambda x: x[column]), "")

    stretches = marked.withColumn("kind", kind).groupBy("conv_id", F.expr(f"place div {STRETCH}").alias("stretch")).agg(
        joined("kind", "place").alias("kinds"), F.min("place").alias("place"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in _FAULTS[1:]],
    )
    whole = stretches.groupBy("conv_id").agg(
        joined("kinds", "place").alias("kinds"), F.min("place").alias("first_place"),
        *[F.sum(f).alias(f) for f in _FAULTS[1:]],
    )
    turns = marked.groupBy("conv_id", "turn").count().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    # s, u, a or another letter for each turn; every neighbour but su, ua and au is illegal.
    roles = F.translate("kinds", _KINDS, "sua-" * len(_FAULTS))
    legal = F.regexp_count(roles, F.lit("[sa](?=u)|u(?=a)"))
    return (
        whole.join(turns, "conv_id")
        .withColumn("best", align("kinds"))
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated",
            (F.length("kinds") - 1 - legal).cast("long").alias("illegal"),
            "best.cost", "best.audit", "first_place", "kinds",
        )
    )


def repaired_turns(marked: DataFrame, repaired: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair, in the order of ``step``.

    ``edit`` is K, R or I; ``turn`` is the number that the turn had, null for inserted ones.
    """
    columns = ["conv_id", "step", "place", "edit", "new_role"]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for conv_id, place, kinds, audit in zip(batch["conv_id"].tolist(), batch["first_place"], batch["kinds"], batch["audit"]):
                state, at = _NOTHING, 0
                for step, letter in enumerate(audit):
                    if letter == "K":
                        state = (ord(kinds[at]) - 97) % 4 + 1
                    elif letter != "D":
                        state = _NEXT[state]
                    if letter != "D":
                        new = None if letter == "K" else "user" if state == _USER else "assistant"
                        rows.append((conv_id, step, None if letter == "I" else place + at, letter, new))
                    at += letter != "I"
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"place": "Int64"})
                        rows = []
        yield pd.DataFrame(rows, columns=columns).astype({"place": "Int64"})

    key = repaired.schema["conv_id"].dataType.simpleString()
    edits = repaired.select("conv_id", "first_place", "kinds", "audit").mapInPandas(
        expand, f"conv_id {key}, step long, place long, edit string, new_role string"
    )
    # Inserted turns have no place; numbers below zero keep them from meeting in one task.
    at = F.coalesce("place", -1 - F.pmod(F.xxhash64("conv_id", "step"), F.lit(1 << 40)))
    texts = marked.select(F.col("place").alias("at"), "turn", "role", "text")
    return edits.withColumn("at", at).join(texts, "at", "left").select(
        "conv_id", "step", "turn", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
