"""Token ids equal those of the tokenizers library, and decode to the same texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import word_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def given():
    return Tokenizer.from_file(FILE)


def texts(given) -> list[str]:
    """Made-up words of pieces of tokens, and odd texts."""
    rng = random.Random(5)
    pieces = [t.replace("</w>", "") for t in given.get_vocab() if t.isascii()]
    glued = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(2000)]
    letters = ["".join(rng.choice("aabhnt's e") for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    odd = [
        "", " \t\n", "a" * 30_000, "ab" * 30_000 + " c", "ΟΔΟΣ Σ", "İstanbul", "éé", "日本語 \U0001f600!", "it's IT'S 123",
        "<|endoftext|>", "x<|startoftext|> y<|endoftext|><|endoftext|", "a b c\x1cd\x85e\x00f",
    ]
    return glued + letters + odd


def test_ids_and_texts_equal_the_library(spark, given):
    vocabulary = word_pieces.load(FILE)
    encode, decode = word_pieces.encoder(spark, vocabulary), word_pieces.decoder(spark, vocabulary)
    rows = list(enumerate(texts(given)))
    ids = spark.createDataFrame([*rows, (-1, None)], "id long, text string").select("id", encode("text").alias("ids"))
    got = {r.id: (r.ids, r.text) for r in ids.withColumn("text", decode("ids")).collect()}
    assert got.pop(-1) == ([], "")
    for i, text in rows:
        want = given.encode(text, add_special_tokens=False).ids
        assert got[i] == (want, given.decode(want, skip_special_tokens=False)), text[:50]


def test_digests_cover_ids_and_texts(spark, given):
    digest = word_pieces.digests(spark, word_pieces.load(FILE))
    rows = list(enumerate(texts(given)[-60:]))
    found = spark.createDataFrame([*rows, (-1, None)], "id long, text string").select("id", digest("text").alias("d"))
    got = {r.id: tuple(r.d) for r in found.collect()}
    assert got.pop(-1) == (0, hashlib.sha256().hexdigest(), hashlib.sha256().hexdigest())
    for i, text in rows:
        ids = given.encode(text, add_special_tokens=False).ids
        decoded = given.decode(ids, skip_special_tokens=False)
        want = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)]
        assert got[i] == (len(ids), *want), text[:50]


def test_null_ids_stay_null(spark):
    decode = word_pieces.decoder(spark, word_pieces.load(FILE))
    assert spark.range(1).select(decode(F.lit(None).cast("array<int>"))).first()[0] is None
