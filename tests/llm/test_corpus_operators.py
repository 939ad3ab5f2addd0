"""Corpus operators on small rows, against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import (
    chat_windows, decontaminate, embedding_dedup, kd_shards, language_id, license_scan, linking,
    minhash_dedup, mixing, quality, repeats,
)

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "su", "ta", "ru", "no") for b in ("r", "n", "st", "ly", "m", "ck")]
DOCS = "doc_id long, text string, source string, lang string, sketch string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, odd rows, and a column named like an internal one."""
    rng = random.Random(4)
    rows, shared = [], prose(rng, 60)
    for i in range(60):
        rows.append([i, prose(rng, rng.randint(1, 120)), f"s{i % 4}" if i % 3 else "s0", "xx"])
    for i in range(60, 90):
        words = rows[i % 7][1].split() + shared.split()
        words[rng.randrange(len(words))] = "changed"
        rows.append([i, " ".join(words), "s0", "xx"])
    for i, text in enumerate([None, "", " \n\t ", "one", "One", rows[0][1], rows[0][1].upper(), "é" * 150, "é" * 99, "ab " * 4000]):
        rows.append([100 + i, text, None, None])
    return spark.createDataFrame([(*r, "kept") for r in rows], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_near_duplicates_match_all_pairs(docs, empty):
    def members(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {r.doc_id: members(r.text) for r in docs.collect()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    group = smallest_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash_dedup.with_components(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert minhash_dedup.with_components(empty).count() == 0


def test_rare_members_find_all_similar_sets(spark):
    """A large group whose texts have much in common, and each something of its own."""
    rng = random.Random(8)
    core = [rng.randrange(2**62) for _ in range(60)]
    sets = {i: {*rng.sample(core, 57), *(rng.randrange(2**62) for _ in range(rng.randint(0, 12)))} for i in range(120)}
    rows = [(i, i % 40, np.array(sorted(s), np.uint64).tobytes()) for i, s in sets.items()]
    found = minhash_dedup.rare_member_pairs(spark.createDataFrame(rows, "id long, label long, members binary"), 85)
    got = {tuple(r) for r in found.collect()}
    want = {
        (a, b) for a in sets for b in sets
        if a < b and a % 40 != b % 40 and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    }
    assert want and want <= got


def test_crowded_buckets_lose_no_link(spark):
    """A chain in one bucket: only neighbours are linked, so no centre reaches all."""
    n = 400
    members = spark.range(n).select(F.lit(1).alias("key"), "id")
    found = linking.connect(members, lambda pairs: pairs.where("b - a = 1"))
    assert {r.component for r in found.collect()} == {0} and found.count() == n


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 20))
    rows = [centres[i % 30] + rng.normal(size=20) * (0.05 if i % 2 else 0.4) for i in range(300)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(40)]  # equal vectors
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20, [1.0] * 3]
    data = spark.createDataFrame(rows + [(900 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    x = np.array([v for _, v in rows])
    cosine = (x @ x.T) / np.outer(np.linalg.norm(x, axis=1), np.linalg.norm(x, axis=1))
    near = (cosine >= 0.95) & ~np.eye(len(x), dtype=bool)
    got = {r.vec_id: r for r in embedding_dedup.with_components(data).collect()}
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.99 * near.sum() <= found <= near.sum()
    assert all((got[900 + i].n_links, got[900 + i].component_id) == (0, 900 + i) for i in range(len(odd)))


def test_unusual_embeddings(spark):
    rows = [(1, [1e200, 1e200]), (2, [2e-200, 2e-200]), (3, [1.0, -1.0]), (3, [1.0, -1.0]), (None, [1.0, -1.0]), (None, None)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = embedding_dedup.with_components(data).collect()
    assert sorted(tuple(r) for r in got if r.vec_id) == [(1, 1, 1), (2, 1, 1), (3, 1, 3), (3, 1, 3)]
    assert [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None)] * 2
    assert embedding_dedup.with_components(data.limit(0)).count() == 0


def test_buckets_stay_small_as_tables_grow():
    """Pairs at the threshold still meet when a bucket takes more hashes."""
    rng = np.random.default_rng(3)
    x, noise = rng.normal(size=(2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.9501 * x + (1 - 0.9501**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    assert embedding_dedup.plan(10_000, 64)[0] < embedding_dedup.plan(10**9, 64)[0]
    for count in (1000, 10**6, 10**8):
        one, two = (embedding_dedup.bucket_keys(v, *embedding_dedup.plan(count, 64)) for v in (x, y))
        assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in zip(one, two)]) >= 0.99


def test_large_component_is_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 7)
    data = spark.range(40).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0), 2 + F.col("id") / 1000).alias("embedding"))
    assert {(r.n_links, r.component_id) for r in embedding_dedup.with_components(data).collect()} == {(39, 0)}


def test_repeats_match_a_scan_of_all_strings(docs, empty):
    seen, expected = set(), {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        raw, gone = (r.text or "").encode(), set()
        for start in range(len(raw) - 99):
            string = raw[start : start + 100]
            if string in seen:
                gone.update(range(start, start + 100))
            seen.add(string)
        kept = bytes(b for i, b in enumerate(raw) if i not in gone)
        expected[r.doc_id] = (len(raw), len(gone), sum(i - 1 not in gone for i in gone), kept)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert got == expected
    assert repeats.without_repeats(empty).count() == 0


def test_repeated_row_is_one_document(spark):
    text = prose(random.Random(1), 80)
    twice = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in repeats.without_repeats(twice).collect()] == [0, 0]


def test_mixture_meets_targets(docs, empty):
    got = mixing.with_copies(docs).collect()
    by_source = defaultdict(list)
    for r in got:
        assert r._size == len((r.text or "").encode().split())
        assert r._copies <= 3
        by_source[r.source].append(r)
    assert set(by_source) == {"s0", "s1", "s2", "s3", None}
    for rows in by_source.values():
        taken = sum(r._copies * r._size for r in rows)
        assert abs(taken - rows[0]._target) <= 2 * max(r._size for r in rows)
    assert abs(sum(rows[0]._target for rows in by_source.values()) - sum(r._size for r in got)) < 1e-6
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r._copies for r in got)
    assert mixing.mix(empty).count() == 0


def test_what_a_source_cannot_take_goes_to_the_others():
    assert mixing.targets([10, 100, 0], [1.0, 1.0, 5.0]) == [30.0, 80.0, 0.0]


def test_shards_are_even_and_keep_copies_together(docs, empty):
    got = kd_shards.with_shard(docs, shards=4).collect()
    assert len(got) == docs.count()
    size = Counter()
    for shard in range(4):
        own = [r for r in got if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        size[shard] = sum(len((r.text or "").encode()) + 1 for r in own)
    longest = max(len((r.text or "").encode()) for r in got)
    assert max(size.values()) - min(size.values()) <= longest + 1
    assert kd_shards.with_shard(empty, shards=4).count() == 0


def test_one_large_group_of_copies_is_parted(spark):
    copies = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    sizes = [r["count"] for r in kd_shards.with_shard(copies, target_bytes=1400).groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) - min(sizes) <= 8


def test_license_phrases_and_notices(spark):
    texts = [
        "Some words.\nReleased under the MIT License.\nmore. UNDER the  mit-license", "thunder the mit license",
        "version 3 of the GNU General Public License: this work is licensed under", "Licensed under CC BY-NC 4.0.",
        "Apache License, Version 2.0", "apache license version 20", None, "", "Ünder the mit license é 5",
    ]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in license_scan.scan(data).collect()}
    assert got[0] == (12, 2, 3, 8, "mit", "mit", 1.0)
    assert got[1] == (4, 0, None, None, "", "", 0.0)
    assert got[2][4:6] == ("", "gpl-3") and got[2][6] == 1.0
    assert got[3] == (7, 1, 2, 2, "cc-by-nc", "cc-by-nc", 1.0)
    assert got[4][1:5] == (1, 0, 0, "apache-2")
    assert got[5][1] == got[8][1] == 0
    assert got[6] == got[7] == (0, 0, None, None, "", "", 0.0)


def test_wrapped_notices_are_found(spark):
    labels, notices = zip(*license_scan.NOTICES.items())
    lead = "Some words that stand before it. "
    wrapped = [textwrap.fill(lead * n + notice, 70, initial_indent="# ", subsequent_indent="# ") for n in (0, 1, 3, 5) for notice in notices]
    data = spark.createDataFrame(list(enumerate(wrapped)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan(data).collect()}
    assert [got[i] for i in range(len(wrapped))] == list(labels) * 4


def test_leaks_are_found_through_edits(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 40)) for i in range(5)] + [(7, None), (8, "too short")]
    edited = items[1][1].replace("a", "A").replace(" ", "  ", 3)[:-1] + "x"
    texts = [prose(rng, 50) + " " + items[0][1] + ". " + prose(rng, 9), edited, prose(rng, 300), None, "", "too short"]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.leaked_items(F.col("text"), spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: [tuple(x) for x in r.found] for r in data.select("doc_id", found.alias("found")).collect()}
    assert got == {0: [(0, 0)], 1: [(1, 1)], 2: [], 3: [], 4: [], 5: [(8, 0)]}


def test_short_items_are_found_as_whole_words():
    search = decontaminate.Searcher([(1, "who is it"), (2, "今天天气怎么样")])
    found = lambda text: [(x["item_id"], x["distance"]) for x in search.find(text)]
    assert found("Who is  it?") == found("somewho is it, who is it") == [(1, 0)]
    assert found("who is its") == found("somewho is it") == found("who as it") == []
    assert found("好。今天天气怎么样?") == [(2, 0)]


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(3)
    for _ in range(60):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for i, x in enumerate(item):
                new.append(min(row[i] + (x != c), row[i + 1] + 1, new[i] + 1))
            row, best = new, min(best, new[-1])
        assert decontaminate.nearest(item, text) == best


def test_chat_windows_read_back(spark):
    # Made-up turns; some hold the template's own control strings.
    said = ["<|end|> a", "b <\\|turn|>", None, "<\\\\|text|>" * 30, "c d e", "f " * 200, "g", "h"]
    turns = [(1, i, ("system", "user", "assistant")[i and 1 + i % 2], t) for i, t in enumerate(said)]
    turns += [(2, None, None, "x"), (2, 1, "assistant", "y")]
    data = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    for budget in (1, 40, 10_000):
        made = chat_windows.windows(data, budget=budget, history=budget // 4)
        got = {r.conv_id: r for r in chat_windows.read_back(made).collect()}
        for conv in (1, 2):
            own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
            masked = "".join(t for r, t in own if r == "assistant")
            whole = "".join(f"{r}\n{t}\n" for r, t in own)
            assert got[conv].n_turns == len(own)
            assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
            assert got[conv].loss_chars == len(masked)
            assert got[conv].loss_sha256 == hashlib.sha256(masked.encode()).hexdigest()
    assert chat_windows.windows(data.limit(0)).count() == 0


def test_quality_on_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    unseen = F.col("doc_id") % 4 == 0
    model = quality.train(docs, labels.where(~unseen))
    scored = docs.withColumn("score", quality.quality_score(model, spark, F.col("text"))).join(labels.where(unseen), "doc_id").collect()
    right = sum((r.score >= quality.GOOD) == (r.quality == 1) for r in scored)
    assert len(scored) > 50 and right / len(scored) > 0.95
    odd = spark.createDataFrame([(None,), ("",), (" ",), ("x" * 100_000,)], "text string")
    scores = [r[0] for r in odd.select(quality.quality_score(model, spark, F.col("text"))).collect()]
    assert scores[0] == scores[1] == scores[2] == pytest.approx(model.prior) and 0 <= scores[3] <= 1


def test_language_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    unseen = F.col("doc_id") % 5 == 0
    model = language_id.train(docs.where(~unseen))
    got = language_id.with_language(docs.where(unseen), model).collect()
    assert sum(r.lang == r.lang_pred for r in got) / len(got) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string")
    assert {(r.lang_pred, r.score) for r in language_id.with_language(odd, model).collect()} == {("und", 0.0)}
    assert language_id.train(docs.limit(0)) is None


def test_clashing_columns_come_back(docs):
    """A table may have columns named like those that the operators work with."""
    names = ["_size", "_part", "_copy", "_copies", "_rate", "_start", "_source", "_place", "_bytes", "_identity", "_k0", "_n", "shard", "slot"]
    table = docs.select("doc_id", "text", "source", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    assert all(r[n] == f"{n}{r.doc_id}" for r in mixed.collect() for n in names)
    sharded = kd_shards.with_shard(table, shards=4).withColumnsRenamed({"shard": "new", "shard_before": "shard", "slot": "at", "slot_before": "slot"})
    rows = sharded.collect()
    assert len(rows) == docs.count() and {r.new for r in rows} == {0, 1, 2, 3}
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
