"""Encode texts as token ids of a byte-pair vocabulary with word ends, and decode them.

Byte-pair encoding is defined by merging a word's bytes pair by pair, best pair first. The
encoder gets the same ids in time linear in the word. An Aho-Corasick automaton finds the
longest token that starts at each place. From left to right the longest token is taken
that may follow the one before it. If none may, the encoder steps back and shortens the
token before. Two tokens may stand side by side if no merge would have joined anything
across their border; that is looked up in a table of pairs, which fills as pairs occur.
Each prefix of a word has one valid encoding, so a place that failed once is not tried again.

Decoding reads tokens from one block of bytes by an offset table, joined by spaces.

The vocabulary is a JSON file of the ``tokenizers`` library: texts are brought to NFC and
lower case, cut by the file's own pattern, and white space is dropped. Strings of special
tokens inside a text become these tokens. The file is read by the driver (a few megabytes)
and travels to the executors, so these need not have it. Null and empty texts have no
tokens and decode to an empty text; null ids stay null. Characters that one of the
libraries' Unicode versions does not know yet may be cut into other words than there.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Encoded stretches of text without spaces that a Python worker remembers, and their greatest length.
STRETCHES_KEPT = 400_000
LENGTH_KEPT = 40
#: Pairs of tokens in the table of those that may follow one another.
PAIRS_KEPT = 200_000
#: Tokens decoded at once, which bounds the memory of decoding a very long text.
IDS_AT_ONCE = 1 << 16

#: Added to the code of a word's last byte: a byte that ends a word is a symbol of its own.
_END = 256


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a vocabulary file.

    Printable bytes of Latin-1 stand for themselves, the others for characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Memo(dict):
    """Recent results of a function; starts anew when it holds ``size`` of them."""

    def __init__(self, function: Callable, size: int):
        super().__init__()
        self.function, self.size = function, size

    def __missing__(self, argument):
        result = self.function(argument)
        if len(argument) <= LENGTH_KEPT:
            if len(self) >= self.size:
                self.clear()
            self[argument] = result
        return result


class Tokens:
    """The text of every token: one block of bytes, and where in it each token starts."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        names = {i: token for token, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}
        entries = [f"{names[i]} ".encode() if i in names else b"" for i in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
        self.block = np.frombuffer(b"".join(entries), dtype=np.uint8)

    def decode(self, ids: Sequence[int]) -> str:
        pieces = []
        for first in range(0, len(ids), IDS_AT_ONCE):
            some = np.asarray(ids[first : first + IDS_AT_ONCE], dtype=np.int64)
            starts, sizes = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
            pieces.append(self.block[shift + np.arange(len(shift))].tobytes())
        return b"".join(pieces)[:-1].decode()


class Vocabulary:
    """Tables of one vocabulary file, built from its text when first used in a process."""

    def __init__(self, definition: str):
        self.definition = definition
        self.built = False

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "built": False}

    def build(self) -> None:
        file = json.loads(self.definition)
        model = file["model"]
        suffix = model["end_of_word_suffix"]
        byte = byte_of_character()

        def symbols(token: str) -> str:
            ends = token.endswith(suffix)
            codes = [byte[c] for c in (token[: -len(suffix)] if ends else token)]
            return "".join(map(chr, codes[:-1])) + chr(codes[-1] + _END * ends)

        ids = model["vocab"]
        # When a token is made, and of which two; single symbols are there from the start.
        self.made, self.halves, self.merges = dict.fromkeys(ids.values(), -1), {}, {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self.merges[pair] = rank
            if whole not in self.halves:
                self.made[whole], self.halves[whole] = rank, pair
        self.pairs = Memo(lambda pair: self.unjoined(*pair), PAIRS_KEPT)
        self.memo = Memo(self.encode_stretch, STRETCHES_KEPT)

        self.ids = {}
        for token, number in sorted(ids.items(), key=lambda item: self.made[item[1]]):
            pair = self.halves.get(number)
            # A token that merging never yields is no candidate.
            if pair is None or self.unjoined(*pair, self.made[number]):
                self.ids[symbols(token)] = number
        self.automaton = ahocorasick.Automaton()
        self.lengths, self.shorter = {}, {}
        for text, number in self.ids.items():
            self.automaton.add_word(text, number)
            self.lengths[number] = len(text)
            self.shorter[number] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None)
        self.automaton.make_automaton()

        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.pattern = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.built = True

    def unjoined(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge before ``until`` joins anything across the border of two tokens.

        Undoes the merges beside the border, latest first. Of equal merges the leftmost
        comes first, so one across the border precedes an equal one to its right.
        """
        while self.merges.get((left, right), until) >= until:
            if self.made[left] > self.made[right]:
                until, left = self.made[left], self.halves[left][1]
            elif right in self.halves:
                until, right = self.made[right] + 1, self.halves[right][0]
            else:
                return True
        return False

    def encode_word(self, word: str) -> list[int]:
        codes = word.encode("utf-8", "replace")
        text = codes[:-1].decode("latin-1") + chr(codes[-1] + _END)
        whole = self.ids.get(text)
        if whole is not None:
            return [whole]
        lengths, shorter, pairs = self.lengths, self.shorter, self.pairs
        size = len(text)
        longest = [0] * size
        for end, token in self.automaton.iter(text):  # ends ascend, so longer tokens come later
            longest[end - lengths[token] + 1] = token
        taken: list[int] = []
        before = None
        place, failed = 0, bytearray(size + 1)
        token: int | None = longest[0]
        while True:
            end = place + lengths[token]
            if not failed[end] and (before is None or pairs[before, token]):
                taken.append(token)
                if end == size:
                    return taken
                before, place, token = token, end, longest[end]
                continue
            token = shorter[token]
            while token is None:
                failed[place] = 1
                token = taken.pop()
                place -= lengths[token]
                before = taken[-1] if taken else None
                token = shorter[token]

    def encode(self, text: str | None) -> list[int]:
        if not self.built:
            self.build()
        out: list[int] = []
        start = 0
        for mark in self.marks.finditer(text or ""):
            self._encode_plain(text[start : mark.start()], out)
            out.append(self.special[mark.group()])
            start = mark.end()
        self._encode_plain((text or "")[start:], out)
        return out

    def _encode_plain(self, text: str, out: list[int]) -> None:
        # Letters are lowered one by one, so a final capital sigma is no special case.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word holds a space or line end, so what stands between them is encoded on its own.
        stretches = lowered.replace("\n", " ").split(" ")
        out.extend(chain.from_iterable(map(self.memo.__getitem__, stretches)))

    def encode_stretch(self, stretch: str) -> list[int]:
        words = self.pattern.findall(stretch)
        if len(words) == 1:
            return self.encode_word(words[0])
        return [token for word in words for token in self.memo[word]]


def load(path: str) -> Vocabulary:
    """The vocabulary in the JSON file at ``path``, which only the driver must reach."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(file.read())


def encoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function from a text column to a column of its token ids."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.array(shared.value.encode(t), dtype=np.int32) for t in texts], dtype=object)

    return encode


def decoder(spark: SparkSession, vocabulary: Vocabulary):
    """A function from a column of token ids to a column of texts."""
    shared = spark.sparkContext.broadcast(Tokens(vocabulary.definition))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if ids is None else shared.value.decode(ids) for ids in rows], dtype=object)

    return decode


def digests(spark: SparkSession, vocabulary: Vocabulary):
    """A function from a text column to the number of its tokens and two digests.

    ``ids_sha256`` covers the ids, joined by spaces, ``decoded_sha256`` the text that they
    decode to. Ids and texts stay in the Python worker, one document at a time.
    """
    encoding, tokens = spark.sparkContext.broadcast(vocabulary), spark.sparkContext.broadcast(Tokens(vocabulary.definition))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                ids = encoding.value.encode(text)
                decoded = tokens.value.decode(ids)
                rows.append((len(ids), _sha256(" ".join(map(str, ids))), _sha256(decoded)))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
