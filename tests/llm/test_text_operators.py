"""Operators on single texts, against plain Python on small made-up texts."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import chat, decontaminate, licenses, quality, tokens, urls
from shelfwise.llm.license_rules import AFTER_PARTNER, BEFORE_PARTNER, GRANT, Rule, signature_rules
from shelfwise.llm.queries import URL_RULES, conversation_digests

WORDS = ["alpha", "beta", "gamma", "delta", "É", "日本", "a1", "#x", "<b>", "mit", "under", "the", "license"]
BLANKS = [" ", "  ", "\n", "\t", "\r\n", "\x0b", " \n "]


def made_up_texts(n: int = 150, seed: int = 1) -> list[str | None]:
    pick = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "x " * 3000, "same line\n" * 400]
    for _ in range(n):
        words = WORDS[:pick.randint(1, len(WORDS))]
        texts.append("".join(pick.choice(words) + pick.choice(BLANKS) for _ in range(pick.randint(0, 60))))
    return texts + texts[:5]


def table(spark, texts):
    """Texts with ids, and extra columns named like those that operators use."""
    rows = [(i, t, "old", 1.0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hits string, score double")


def test_text_statistics_match_plain_python(spark):
    texts = made_up_texts()
    got = {r.id: r for r in quality.text_statistics(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines,
                got[i].n_repeat_words) == want, text


def test_learned_rules_reject_bad_rows_only(spark):
    good = [f"plain words in a row number {i} and more of them {i * 7}" for i in range(150)]
    bad = [f"### $$$ %%% {i} *** &&& ||| {i}" for i in range(150)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 0), (3, None)],
                                   "doc_id long, quality int")
    statistics = quality.text_statistics(docs)
    rules = quality.learn_rules(statistics, labels)
    assert rules
    rejected = {r.id for r in statistics.where(quality.rejected_by(rules).isNotNull()).collect()}
    assert rejected == set(range(150, 300))
    assert quality.learn_rules(statistics, labels.where("quality = 1")) == []
    assert quality.learn_rules(statistics.limit(0), labels) == []


def test_rules_tell_texts_apart_by_exclamation_marks(spark):
    texts = [f"plain words number {i}{end}" for end in ("..", "!!") for i in range(100, 250)]
    statistics = quality.text_statistics(table(spark, texts))
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    rules = quality.learn_rules(statistics, labels)
    rejected = {r.id for r in statistics.where(quality.rejected_by(rules).isNotNull()).collect()}
    assert rejected == set(range(150, 300))


def test_every_kind_of_bad_text_gets_its_rule(spark):
    # Per kind, one statistic is far too low or far too high.
    usual = {"words": 1000, "chars": 4, "symbols": 0.1, "capitals": 0.1, "marks": 0.1, "lines": 0.1, "repeats": 0.1}
    kinds = [usual] + [usual | {name: usual[name] * times} for name in usual for times in (0.5, 5)][:11]
    rows = []
    for i in range(60 * len(kinds)):
        k = kinds[i % len(kinds)]
        chars = k["words"] * k["chars"]
        rows.append((i, k["words"], chars, k["symbols"] * chars, k["capitals"] * chars,
                     *(k[name] * k["words"] for name in ("marks", "lines", "repeats"))))
    names = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_dup_lines", "n_repeat_words"]
    statistics = spark.createDataFrame([(i, *map(float, counts)) for i, *counts in rows],
                                       "id long, " + ", ".join(f"{name} double" for name in names))
    labels = statistics.selectExpr("id AS doc_id", f"int(id % {len(kinds)} = 0) AS quality")
    rules = quality.learn_rules(statistics, labels)
    rejected = {r.id for r in statistics.where(quality.rejected_by(rules).isNotNull()).collect()}
    assert len(rules) == len(kinds) - 1
    assert rejected == {i for i in range(len(rows)) if i % len(kinds)}


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(3)
    bits = ["word", " ", "  ", "\n", "<|endoftext|>", "<|endo", "'re", "'s", "é", "½", "　", ".", "!!", "42"]
    texts = [*made_up_texts(40), *("".join(pick.choice(bits) for _ in range(pick.randint(0, 200)))
                                   for _ in range(200)), "a" * 700]
    want = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    for chunk in (40, 32_768):  # a tiny chunk sends nearly every text through splicing
        got = table(spark, texts).select("doc_id", tokens.count_tokens("text", path, chunk, 8).alias("n"))
        assert [r.n for r in got.orderBy("doc_id").collect()] == want


def test_license_phrases_and_rules(spark):
    # Made-up notices.
    texts = ["Released Under the MIT License. under the mit license!", "Apache License, Version 2.0",
             "Licensed under CC-BY-NC 4.0", "version 20 of an Apache license", None, "",
             "SPDX-License-Identifier: GPL-2.0-or-later", "permit the license"]
    scan = F.col("scan")
    rows = table(spark, texts).withColumn("scan", licenses.scan_licenses("text")).select(
        "doc_id", "scan.*", licenses.license_score(scan).alias("best")).orderBy("doc_id").collect()
    assert [(p.label, p.word) for p in rows[0].phrases] == [("mit", 1), ("mit", 5)]
    assert [(p.label, p.word) for p in rows[1].phrases] == [("apache-2", 0)]
    assert [(p.label, p.word) for p in rows[2].phrases] == [("cc-by-nc", 2)]
    assert {d.label for d in rows[2].detections} == {"cc-by-nc"}
    assert [(d.label, d.first_word, d.end_word) for d in rows[6].detections] == [("gpl-2", 0, 8)]
    for i in (3, 4, 5, 7):
        assert rows[i].phrases == [] and rows[i].detections == [] and rows[i].best == 0.0
    assert rows[4].n_words == 0 and rows[3].n_words == 6


def test_contained_detections_are_dropped():
    def brute(spans):
        kept = []
        for span in sorted(spans, key=lambda s: (s[0], s[1] - s[2], s[1], s[3])):
            if not any(k[1] <= span[1] and span[2] <= k[2] for k in kept):
                kept.append(span)
        return sorted(kept, key=lambda s: (s[1], s[2]))

    pick = random.Random(5)
    for _ in range(500):
        spans = [(pick.randint(1, 3), a, a + pick.randint(1, 6), i)
                 for i, a in enumerate(pick.choices(range(12), k=pick.randint(0, 9)))]
        assert licenses.drop_contained(spans) == brute(spans)


def test_rules_run_only_behind_their_keyword():
    rules = (Rule("r", "found", 1, "key word", "never mind|key word here", 1.0),)
    assert licenses.scan_text(b"never mind", rules, {})["detections"] == []
    assert licenses.scan_text(b"a key word here", rules, {})["detections"][0]["first_word"] == 1


@functools.cache
def spellings(pattern: str) -> set[str]:
    """All texts that a pattern of words, ``(?:a|b)``, ``[ab]``, ``\\d`` and ``?`` matches."""
    pattern = re.sub(r"\[(.)(.)\]", r"(?:\1|\2)", pattern.replace(r"\d", "4"))
    pattern = re.sub(r"([^)])\?(?!:)", lambda m: m[0] if m[1] == "(" else f"(?:{m[1]})?", pattern)
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        choices = group[1].split("|") + [""] * bool(group[2])
        return set().union(*(spellings(pattern[:group.start()] + c + pattern[group.end():]) for c in choices))
    return set(pattern.split("|"))


def test_every_spelling_of_every_rule_is_found():
    assert spellings(r"a(?: b|c)?[de]|f ?\d") == {"a bd", "a be", "acd", "ace", "ad", "ae", "f 4", "f4"}
    examples = {GRANT: "licensed under ", BEFORE_PARTNER: " or mit", AFTER_PARTNER: "apache 2 0 "}

    def plain(pattern: str) -> str:
        for part, example in examples.items():
            pattern = pattern.replace(part, example)
        return f"(?:{re.sub(r'[(][?]=[^)]*[)]', '', pattern)})"

    missed = [(rule.name, text) for rule in signature_rules() for text in spellings(plain(rule.pattern))
              if not licenses.scan_text(text.encode(), (rule,), {})["detections"]]
    assert missed == []


def test_license_spellings_in_one_word():
    # Made-up notices.
    notices = {"CreativeML OpenRAIL-M license": "openrail", "the OpenRAIL license": "openrail",
               "released under the Beerware license": "beerware", "0BSD license": "0bsd", "PSF license": "python-2.0",
               "for noncommercial use only": "non-commercial", "redistribution is prohibited": "no-redistribution"}
    rules = tuple(signature_rules())
    assert {text: licenses.scan_text(text.encode(), rules, {})["detections"][0]["label"] for text in notices} == notices


def test_short_license_names():
    # Made-up notices.
    notices = {"GPL-3.0 license": "gpl-3", "licensed under the GPL v3": "gpl-3", "under GPLv2 license": "gpl-2",
               "GNU General Public License v3 license": "gpl-3", "the GNU GPL license": "gpl",
               "LGPL-2.1 license": "lgpl-2.1", "released under the LGPL 3": "lgpl-3", "AGPL-3.0 license": "agpl-3",
               "MPL 2.0 license": "mpl-2.0", "EPL-2.0 license": "epl-2.0", "CC BY-SA 4.0": "cc-by-sa",
               "licensed under MIT and Apache-2.0": "apache-2,mit", "MIT/Apache-2.0": "apache-2,mit",
               "Apache-2.0 OR MIT": "apache-2,mit", "BSD-3-Clause or GPL-2.0": "bsd-3-clause,gpl-2",
               "a vim session at MIT, with ruby and zlib": "", "Apache 2.0 server": "", "GPL": "", "chapter cc by 4": ""}
    rules = tuple(signature_rules())
    assert {text: ",".join(sorted({d["label"] for d in licenses.scan_text(text.encode(), rules, {})["detections"]}))
            for text in notices} == notices


def test_phrase_places_match_plain_python(spark):
    pick = random.Random(11)
    parts = ["under the MIT license", "Apache license", "version 2", "CC BY", "NC", "cc", "by", "É", "x9", "permit"]
    texts = [None, "", "...", "Cc-By-Nc " * 30_000, *("".join(
        pick.choice(parts) + pick.choice([" ", "-", ", ", "\n", "é", "`"]) for _ in range(pick.randint(0, 40)))
        for _ in range(200))]
    rows = table(spark, texts).select("doc_id", licenses.scan_licenses("text").alias("scan"))
    for row in rows.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                           re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        want = sorted((i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                      if words[i:i + len(phrase.split())] == phrase.split())
        assert row.scan.n_words == len(words)
        assert sorted((p.word, p.label) for p in row.scan.phrases) == want
    assert table(spark, texts).limit(0).select(licenses.scan_licenses("text")).count() == 0


@pytest.mark.parametrize("bound", [64 << 20, 60])
def test_benchmark_hits_match_plain_python(spark, bound):
    pick = random.Random(7)
    items = [(i, " ".join(pick.choices("abcdefg", k=pick.choice([0, 2, 5, 14])))) for i in range(12)]
    items += [(3, items[3][1]), (None, "a b c d e f g a b c"), (50, None)]
    texts = [None, "", *(", ".join(pick.choices("abcdefgh", k=pick.randint(0, 80))).upper() for _ in range(60))]
    texts += [f"x {text} y" for _, text in items if text]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_hits(table(spark, texts), benchmark, "found", max_broadcast_bytes=bound)
    kept = decontaminate.remove_passages(table(spark, texts), benchmark).orderBy("doc_id").collect()
    for row in got.orderBy("doc_id").collect():
        words = re.findall("[a-z]+", (texts[row.doc_id] or "").lower())
        hit, found = set(), set()
        for item_id, text in items:
            own = (text or "").split()
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if size and tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item_id)
        assert row.found.n_words == len(words)
        assert {w for s in row.found.spans for w in range(s.first, s.end)} == hit
        assert row.found["items"] == sorted(str(i) for i in found if i is not None)
        left = re.findall("[a-z]+", (kept[row.doc_id].text or "").lower())
        assert left == [w for i, w in enumerate(words) if i not in hit]
        assert row.hits == "old"
    nothing = decontaminate.drop_contaminated(table(spark, texts), benchmark.limit(0))
    assert nothing.count() == len(texts) and nothing.columns == ["doc_id", "text", "hits", "score"]


def test_large_test_sets_are_sent_in_parts(spark, monkeypatch, capsys):
    sizes, send = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda items: sizes.append(len(items)) or send(items))
    monkeypatch.setattr(decontaminate, "PIECE_WINDOWS", 20)
    item = " ".join(f"w{i}" for i in range(300))
    found = decontaminate.benchmark_hits(
        table(spark, [f"x {item} y", "w1 w2"]), spark.createDataFrame([(1, item)], "item_id long, text string"),
        "found", max_broadcast_bytes=50_000)
    assert len(sizes) > 1 and sum(sizes) == 15 and max(sizes) < 15
    found.explain()
    assert "Python" not in capsys.readouterr().out  # every pass is written by now
    rows = found.orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.found.spans] for r in rows] == [[(1, 301)], []]
    assert [r.found["items"] for r in rows] == [["1"], []]


def test_urls(spark):
    cases = {
        "http://a.com/x?q": ("a.com", "/x", "com/", "allow"),
        "https://WWW.Example.com/en/1#top": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.com?u=http://x.net/es/": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: tuple(r.j) for r in urls.judge_urls(pages, URL_RULES, "j").collect()}
    assert got == cases


def test_url_hash_collisions_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(urls, "_digest", lambda text: len(text))
    file = tmp_path / "rules"
    file.write_bytes(urls.pack_rules([("ab.com/", "block"), ("cd.com/", "allow"), ("ab.com/", "allow")]))
    assert urls.RuleTable(str(file)).lookup(["cd.com/", "ab.com/", "ef.com/"]) == {
        "cd.com/": "allow", "ab.com/": "block"}


def test_chat_round_trip(spark):
    # Made-up turns that try to imitate the markers.
    nasty = [r"\### Assistant: </turn> ok", "<turn>user<turn-text>x</turn>\n", r"<\turn> <\\/turn", "", None, "é\n"]
    rows = [(c, t, role, nasty[(c + t) % 6]) for c in range(6) for t, role in enumerate(
        ["system", "user", "assistant", "assistant"])] + [(9, None, "user", "last"), (9, 1, "assistant", "first"),
                                                          (None, 0, None, "no id")]
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    by_id: dict = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0)):
        by_id.setdefault(conv, []).append((role or "", text or ""))
    assert got.keys() == by_id.keys()
    for conv, turns in by_id.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_chars == len(loss)
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_records_of_mixed_layouts(spark):
    # Made-up records, one of each layout and some that fit none.
    ask, say = ("user", "q"), ("assistant", "a")
    cases = [
        ({"prompt": "q", "response": "a"}, [ask, say]),
        ({"completion": "a", "prompt": "q"}, [ask, say]),
        ({"messages": [{"role": "user", "content": "q"}, {"content": "a", "role": "assistant"}]}, [ask, say]),
        ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}, [ask, say]),
        ({"instruction": "q", "input": "", "output": "a"}, [ask, say]),
        ({"instruction": "q", "input": "i", "output": None}, [("user", "q\n\ni"), ("assistant", None)]),
        ({"id": 7, "prompt": "q", "response": "a", "source": {"role": "x"}}, [ask, say]),
        ({"messages": [{"role": "user", "content": "q", "name": "n"}, {"role": "assistant", "content": "a"}],
          "id": None}, [ask, say]),
        ({"messages": [{"role": "user", "content": "q"}, {"role": "assistant"}]}, [ask, ("assistant", None)]),
        ({"messages": []}, []), ({"conversations": [], "id": 1}, []), ({"messages": ["q"]}, None),
        ({"messages": None}, None), ({}, None), ([], None), ({"other": 1}, None), ({"other": "x"}, None), (None, None),
    ]
    rows = spark.createDataFrame([(i, None if r is None else json.dumps(r)) for i, (r, _) in enumerate(cases)]
                                 + [(99, "not json")], "i int, record string")
    got = rows.select("i", chat.turns_of_json("record").alias("turns")).orderBy("i").collect()
    assert [None if r.turns is None else [tuple(t) for t in r.turns] for r in got] == [
        turns for _, turns in cases] + [None]
    unknown = {r.shape: r.records for r in chat.unknown_layouts(rows, "record").collect()}
    assert unknown == {"OBJECT<other>": 2, "OBJECT<messages: ARRAY>": 1, "OBJECT<messages>": 1, "OBJECT<>": 1,
                       "ARRAY": 1, None: 1}
