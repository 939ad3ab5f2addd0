"""Find license notices in texts.

Two searches run over every whole text. Fixed phrases are matched word by word. And a
set-similarity join finds every block that holds at least nine tenths of the words of a
known notice, whatever their order and punctuation. Blocks are lines, however long, and
overlapping windows of words that run on over line ends, as notices are often wrapped:

* words of the notices are ordered by how many documents have them, rarest first;
* a block that shares enough words with a notice must share one of the notice's first
  few (prefix filter), so candidates come from an equi-join on those words;
* blocks with too few of the words are dropped (length filter), and so are pairs whose
  remaining words could not make up the rest (position filter);
* the candidates left are compared in full.

Words are runs of letters and digits, with A-Z in lower case; all characters beyond
ASCII count as letters. A null text is an empty one and holds nothing. Repeated lines
and repeated notices count once for labels; every place of a phrase counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that name a license, by label.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Notices as authors write them, by label.
NOTICES = {
    "mit": "Released under the MIT License.",
    "apache-2": "Licensed under the Apache License, Version 2.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
}

#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]"  # the most frequent range first, which is tried first


def _words_of(phrase: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in phrase.lower()).split()


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{_WORD}+")).cast("long")


def with_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add ``n_words``, ``n_base``, ``first_word``, ``last_word`` and ``base`` (labels)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    places, firsts, lasts, labels = {}, [], [], []
    for at, (label, phrase) in enumerate(phrases.items()):
        # Java ignores case for ASCII letters only, as wanted. That no word character stands
        # before the first word is tested behind it, so most of a text is skipped fast.
        first, *rest = _words_of(phrase)
        place = f"(?i){first}(?<!{_WORD}{first})" + "".join(f"{_GAP}+{w}" for w in rest) + f"(?!{_WORD})"
        places[f"_places{at}"] = F.regexp_count(text, F.lit(place)).cast("long")
        n = F.col(f"_places{at}")
        before_first = F.split(text, place, 2)[0]
        before_last = F.regexp_extract(text, f"(?s)^(.*){place}", 1)
        firsts.append(F.when(n > 0, count_words(before_first)))
        lasts.append(F.when(n > 0, count_words(before_last)))
        labels.append(F.when(n > 0, F.lit(label)))
    return docs.withColumns(places).withColumns({
        "n_words": count_words(text),
        "n_base": reduce(lambda a, b: a + b, [F.col(name) for name in places]),
        "first_word": F.least(*firsts),
        "last_word": F.greatest(*lasts),
        "base": F.array_compact(F.array(*labels)),
    }).drop(*places)


def windows(words: Column, step: int) -> Column:
    """Runs of twice ``step`` words, one from every ``step``-th word on."""
    cut = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 1, F.lit(step)), lambda i: F.slice(w, i + 1, 2 * step))
    # As the element of an array, the words are worked out once and not for each window.
    return F.get(F.transform(F.array(words), cut), 0)


def matching_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """``doc_id``, ``label`` and ``share`` of the notice's words, for every match."""
    sets = {label: set(_words_of(notice)) for label, notice in notices.items()}
    vocabulary = sorted(set().union(*sets.values()))
    words = lambda text: F.split(F.lower(text), f"{_GAP}+")
    known = F.array(*[F.lit(w) for w in vocabulary])
    used = docs.select(F.explode(F.array_intersect(known, words(F.col("text")))).alias("word"))
    frequency = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))

    needed, prefixes = {}, []
    for label, members in sets.items():
        ranked = [w for w in order if w in members]
        need = needed[label] = -int(-len(ranked) * containment // 1)
        for at, word in enumerate(ranked[: len(ranked) - need + 1]):
            prefixes.append((word, at, label, ranked, need))
    # A few rows for each notice, so this side has a fixed size.
    notice_prefixes = docs.sparkSession.createDataFrame(
        prefixes, "word string, at int, label string, notice array<string>, need int"
    )
    # The prefix filter again, on whole texts and lines, before they are cut into words.
    holds_prefix = lambda text: reduce(lambda a, b: a | b, [F.contains(F.lower(text), F.lit(w)) for w in sorted({p[0] for p in prefixes})])
    texts = docs.where(holds_prefix(F.col("text")))
    lines = texts.select("doc_id", F.explode(F.split("text", r"\n")).alias("content")).where(holds_prefix(F.col("content")))
    # Every run of words as long as the longest notice lies within one window.
    longest = max(len(_words_of(notice)) for notice in notices.values())
    runs = texts.select("doc_id", F.explode(windows(words(F.col("text")), longest)).alias("content"))
    blocks = lines.select("doc_id", words(F.col("content")).alias("content")).union(runs)
    # array_intersect keeps the order of its first argument: rarest words first.
    ordered = F.array(*[F.lit(w) for w in order])
    held = blocks.select("doc_id", F.array_intersect(ordered, F.col("content")).alias("held"))
    held = held.where(F.size("held") >= min(needed.values()))
    pairs = held.select("*", F.posexplode("held").alias("place", "word")).join(F.broadcast(notice_prefixes), "word")
    reachable = F.least("at", "place") + 1 + F.least(F.size("notice") - F.col("at"), F.size("held") - F.col("place")) - 1
    shared = F.size(F.array_intersect("notice", "held"))
    return (
        pairs.where((F.size("held") >= F.col("need")) & (reachable >= F.col("need")))
        .where(shared >= F.col("need"))
        .select("doc_id", "label", (shared / F.size("notice")).alias("share"))
        .distinct()
    )


def scan(docs: DataFrame) -> DataFrame:
    """One row per document id with phrase places, labels of both searches and a score.

    ``score`` is the largest share of a notice found in one block, 1 where a phrase stands.
    """
    found = matching_notices(docs).groupBy("doc_id").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    both = with_phrases(docs).drop("text").join(found, "doc_id", "left")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    none = F.array().cast("array<string>")
    return both.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.coalesce("more", none))).alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
