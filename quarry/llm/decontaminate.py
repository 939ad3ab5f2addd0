"""Find benchmark items that leaked into a corpus, small edits included.

Both sides are reduced to lower-case words with single spaces. An item of n characters
may differ in up to a twentieth of them. Cut into one piece more than that budget, at
least one piece must stand in the text unchanged. All pieces of all items are searched
in one pass over each whole text; where a piece is found, the stretch around it is
compared with the item by Myers' bit-parallel edit distance.

Items under 40 characters after reduction must stand in the text unchanged and as whole
words, as they would resemble much by chance. Null texts and items match nothing. Items that are equal are each reported. Texts are searched
one by one, so copies and very long texts need no more than their own length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Shorter items are searched for word by word, without edits.
SHORTEST_EDITED = 40
#: Characters of items that one pass searches for; larger benchmarks take several passes.
PASS_CHARACTERS = 4_000_000

_WORD = re.compile(r"\w+")


def plain(text: str | None) -> str:
    return " ".join(_WORD.findall((text or "").lower()))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of nearly equal length, with their places."""
    ends = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(ends, ends[1:])]


def stands_at(item: str, text: str, begin: int) -> bool:
    """Whether the item that begins there starts and ends between words."""
    end = begin + len(item)
    return (not begin or text[begin - 1] == " ") and text[end : end + 1] in ("", " ")


def nearest(item: str, text: str) -> int:
    """Smallest edit distance between the item and any stretch of the text."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | ~(across | plus) & full, plus & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        equal |= minus
        plus, minus = down | ~(equal | up) & full, up & equal
        best = min(best, distance)
    return best


class Searcher:
    """Pieces of a set of items, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        budget = lambda item: int(len(item) * error_rate) if len(item) >= SHORTEST_EDITED else 0
        self.items = [(key, item, budget(item)) for key, item in items]
        owners: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item, budget) in enumerate(self.items):
            for at, piece in pieces(item, budget):
                owners.setdefault(piece, []).append((number, at))
        self.tree = ahocorasick.Automaton()
        for piece, found in owners.items():
            self.tree.add_word(piece, (len(piece), found))
        self.tree.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """The items in the text, each with its smallest distance."""
        text = plain(text)
        starts: dict[int, set[int]] = {}
        for end, (size, found) in self.tree.iter(text) if self.items else ():
            for number, at in found:
                starts.setdefault(number, set()).add(end + 1 - size - at)
        out = []
        for number, begins in sorted(starts.items()):
            key, item, budget = self.items[number]
            if len(item) < SHORTEST_EDITED:
                if any(stands_at(item, text, begin) for begin in begins):
                    out.append({"item_id": key, "distance": 0})
                continue
            best, done = budget + 1, -1
            for begin in sorted(begins):
                # Pieces of one copy suggest nearly the same start: compare the stretch once.
                if begin <= done:
                    continue
                done = begin + budget
                best = min(best, nearest(item, text[max(0, begin - budget) : done + len(item) + budget]))
                if not best:
                    break
            if best <= budget:
                out.append({"item_id": key, "distance": best})
        return out


def leaked_items(text: Column, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> Column:
    """A column with the items (item_id, distance) of ``benchmark`` (item_id, text) in each text."""
    items = [(r["item_id"], plain(r["text"])) for r in benchmark.select("item_id", "text").toLocalIterator()]
    blocks: list[list[tuple[int, str]]] = [[]]
    size = 0
    for key, item in sorted((i for i in items if i[1]), key=lambda i: i[1]):
        if size > PASS_CHARACTERS:
            blocks, size = [*blocks, []], 0
        blocks[-1].append((key, item))
        size += len(item)

    def search(block: list[tuple[int, str]]) -> Column:
        @F.pandas_udf("array<struct<item_id: long, distance: int>>")
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            searcher = Searcher(block, error_rate)
            for texts in batches:
                yield texts.map(searcher.find, na_action=None)

        return find(text)

    return F.concat(*[search(block) for block in blocks])
