"""Operators on whole tables, against plain Python on small made-up tables."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import language, mixing, sharding, simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [words[i:i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int = 2) -> dict[int, int]:
    """The smallest key reachable from each key."""
    root = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_near_duplicates_match_plain_python(spark):
    pick = random.Random(2)
    base = [" ".join(pick.choices("abcdefghijkl", k=pick.randint(1, 60))) for _ in range(25)]
    texts = [None, "", " \n", *base, *base[:9], *(t + " extra" for t in base[::2]), *(t.upper() for t in base[::3])]
    docs = spark.createDataFrame([(100 - i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    prints = {100 - i: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fp & (2 ** 64 - 1) for r in got} == prints
    groups = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in got} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert kept.columns == docs.columns


@pytest.mark.parametrize("max_bucket", [2, 64])
def test_links_are_complete_in_small_and_crowded_keys(spark, max_bucket):
    pick = random.Random(4)
    values = {0}
    for centre in (pick.getrandbits(64) for _ in range(4)):
        for _ in range(40):
            value = centre
            for bit in pick.sample(range(64), pick.randint(0, 5)):
                value ^= 1 << bit
            values.add(value)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed], "fp long"), 2, max_bucket)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {s: roots.get(s, s) for s in signed} == plain_groups(signed)


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(5, "one two three four"), (3, "one two three four"), (5, "nine eight seven six"),
            (5, "nine eight seven six"), (None, "quite another text here"), (None, "quite another text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(simhash.drop_near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in kept] == [(3, "one two three four"), (5, "nine eight seven six"),
                                        (None, "quite another text here")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert {r.component_id for r in simhash.near_duplicates(docs).where("doc_id IS NULL").collect()} == {None}


def corpus(spark, n: int = 600):
    """One source holds half of all rows; some rows lack a source, id or text."""
    pick = random.Random(6)
    rows = [(i, " ".join(["w"] * pick.randint(0, 90)), "big" if i % 2 else pick.choice(["a", "b", "c", None]), "x")
            for i in range(n)]
    rows += [(None, "no id here", "a", "x"), (None, None, "b", "x"), rows[0], rows[1]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def plain_targets(sizes: dict, weights: dict, share: float, repeats: int) -> dict:
    """Share out by weight, again and again, until no target is above its limit."""
    left, done = share * sum(sizes.values()), {}
    while True:
        level = left / sum(weights[s] for s in sizes if s not in done)
        over = [s for s in sizes if s not in done and level * weights[s] > repeats * sizes[s]]
        if not over:
            return {s: done.get(s, level * weights[s]) for s in sizes}
        for s in over:
            done[s] = repeats * sizes[s]
            left -= done[s]


@pytest.mark.parametrize("shard_words", [mixing.MIN_SHARD_WORDS, 700])
def test_mix_meets_its_targets(spark, monkeypatch, shard_words):
    monkeypatch.setattr(mixing, "MIN_SHARD_WORDS", shard_words)
    docs = corpus(spark)
    rows = mixing.mix_sources(docs, [3.0, 1.0, 2.0], block_words=8).collect()
    assert len(rows) == docs.count()
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
    weights = dict(zip(["a", "b", "big", "c", None], [3, 1, 2, 3, 1], strict=True))
    targets = plain_targets(sizes, weights, 1.5, 2)
    for r in rows:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source])
    shards = sum(math.ceil(n / shard_words) for n in sizes.values())
    assert all(abs(taken[s] - targets[s]) <= 12 * (shards + 1) for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), [3.0, 1.0, 2.0], block_words=8).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_tiny_sources_get_their_share(spark):
    rows = [("w " * 90, "big")] * 100 + [("w " * 70, "short"), ("w " * 40, "rare"), ("w " * 9, "rare"), ("w", "word")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("short", 1.0), ("rare", 0.0015), ("word", 1.0)],
                                    "source string, weight double")
    got = {r.source: r for r in mixing.mix_sources(docs, weights, share=1.0).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert 10 < got["rare"].target < 20 and got["short"].target == 140
    assert all(abs(r.taken - r.target) <= 1 for r in got.values())


def test_blocks_are_as_large_as_the_smallest_source_allows(spark):
    docs = spark.createDataFrame([(i, "w " * 5000, "ab"[i % 2]) for i in range(40)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    sources = docs.select("source").distinct()
    assert [mixing.block_size(sources.selectExpr("source", f"{t} AS target")) for t in ("0", "1", "5500", "1e12")] == [
        1, 1, 5, 1024]
    got = mixing.mix_sources(docs, weights, share=0.5).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert {r.source: r.target for r in got} == {"a": 25_000, "b": 75_000}
    assert all(r.taken % 25 == 0 and abs(r.taken - r.target) <= 25 for r in got)


def test_mixed_documents_are_whole_rows(spark):
    docs = corpus(spark)
    mixed = mixing.mixed_documents(docs, [3.0, 1.0, 2.0], block_words=8)
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    want = {r.source: r.target for r in mixing.mix_sources(docs, [3.0, 1.0, 2.0]).select("source", "target").distinct().collect()}
    assert all(abs(words[s] - t) <= 120 for s, t in want.items())
    assert mixed.join(docs, docs.columns, "left_anti").where("doc_id IS NOT NULL AND source IS NOT NULL").count() == 0
    assert mixing.mixed_documents(docs.limit(0), [1.0]).count() == 0


def test_blocks_follow_highest_quotients(spark):
    pick = random.Random(8)
    for _ in range(3):
        votes = [pick.choice([0, 1, 5, 40, 300, 5000]) * pick.random() for _ in range(12)]
        parts = spark.createDataFrame([(str(i), 0, v) for i, v in enumerate(votes)],
                                      "source string, shard int, votes double")
        got = {int(r.source): r.blocks for r in mixing.apportion_blocks(parts, 10).collect()}
        want = [0] * len(votes)
        for _ in range(round(sum(votes) / 10)):
            want[max(range(len(votes)), key=lambda i: votes[i] / (2 * want[i] + 1))] += 1
        assert got == dict(enumerate(want))


def test_shards_fit_and_follow_hash_bits(spark):
    pick = random.Random(9)
    rows = [(i, "x" * pick.choice([0, 5, 50, 400]), "s") for i in range(700)]
    rows += [(900, "y" * 5000, "s"), (None, None, "s"), *[(7, "same row again", "s")] * 300]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard_id string")
    got = sharding.assign_shards(docs, 2000).collect()
    assert len(got) == len(rows)
    shards: dict = {}
    for r in got:
        shards.setdefault(r.shard_id, []).append(r)
    for name, members in shards.items():
        size = sum(r.n_bytes for r in members)
        assert {(r.shard_bytes, r.shard_rows) for r in members} == {(size, len(members))}
        assert size <= 2000 or len(members) == 1
        # Split only where needed: the bucket above was too large.
        above = [r for other, rows in shards.items() if other.startswith(name[:-1]) for r in rows]
        assert sum(r.n_bytes for r in above) > 2000
        assert not any(other != name and other.startswith(name) for other in shards)
    assert {r.shard_id for r in sharding.assign_shards(docs, 1 << 30).collect()} == {"s"}
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0


def test_language_model_on_held_out_rows(spark):
    pick = random.Random(10)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "keit", "ver"], "cc": ["eau", "oux", "ré", "tion"]}

    def text(lang):
        return " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(pick.randint(5, 40)))

    rows = [(i, text(lang), lang) for i, lang in enumerate(pick.choices(list(syllables), k=400))]
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "123 !?", "cc"), (1003, text("bb"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r for r in docs.select("doc_id", "lang", language.predict_language(model, "text").alias("p"))
             .select("doc_id", "lang", "p.*").collect()}
    held_out = [found[i] for i, _, _ in rows if i % 2]
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.98 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", "bb"]
    assert language.keep_identified(docs, model).where("doc_id IN (1000, 1001, 1002)").count() == 0
    unsure = replace(model, temperature=1e6)  # every label scores about a third
    assert language.keep_identified(docs, unsure).count() == len(rows) + 1
    empty = language.fit_language_model(docs.limit(0))
    assert {r.p.lang_pred for r in docs.select(language.predict_language(empty, "text").alias("p")).collect()} == {"und"}


def test_language_sample_takes_copies_once(spark):
    rows = [("the same text", "aa")] * 3000 + [(f"text {'x' * i}", "aa") for i in range(40)]
    labelled = spark.createDataFrame(rows, "text string, label string")
    sample = language._sample(labelled, {"aa": 41}, rows_per_label=41, bits=12)
    assert len(sample) == 41
