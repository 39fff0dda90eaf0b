"""Licence detection by ordered signature rules.

A text is read as lower-case words joined by single blanks. One automaton finds
the keywords of all rules in a single pass, and only rules whose keyword occurs
run their pattern. Where detections overlap, the one with the better priority
wins, and within a priority the one that contains the other.
"""

from __future__ import annotations

import bisect
import functools
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.license_rules import Rule, signature_rules
from shelfwise.llm.text import alnum_words, utf8

#: Plain phrases that always count, with the label each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
PHRASE_CONFIDENCE = 0.9

SCAN_TYPE = ("struct<n_words: bigint, "
             "phrases: array<struct<label: string, word: bigint>>, "
             "detections: array<struct<rule: string, label: string, priority: int, "
             "confidence: double, first_word: bigint, end_word: bigint>>>")


@functools.lru_cache(maxsize=8)
def _compiled(rules: tuple[Rule, ...]) -> tuple[ahocorasick.Automaton, list[re.Pattern]]:
    """An automaton from keywords, as whole words, to rule numbers; and the patterns."""
    by_keyword = defaultdict(list)
    for i, rule in enumerate(rules):
        for keyword in rule.keyword.split("|"):
            by_keyword[f" {keyword} "].append(i)
    automaton = ahocorasick.Automaton()
    for keyword, numbers in by_keyword.items():
        automaton.add_word(keyword, numbers)
    automaton.make_automaton()
    return automaton, [re.compile(f"(?<= )(?:{rule.pattern})(?= )") for rule in rules]


def drop_contained(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of ``(priority, start, end, rule)``, those not inside an earlier choice.

    Priorities are taken in order. A span goes when one that was kept, of a
    better priority or longer in the same one, covers it. Of equal spans the
    first rule's stays.
    """
    kept: list[tuple[int, int, int, int]] = []
    by_priority = defaultdict(list)
    for span in spans:
        by_priority[span[0]].append(span)
    for priority in sorted(by_priority):
        kept.sort(key=lambda s: s[1])
        starts = [s[1] for s in kept]
        reach = [0, *accumulate((s[2] for s in kept), max)]
        furthest = 0
        for span in sorted(by_priority[priority], key=lambda s: (s[1], -s[2], s[3])):
            covered = max(furthest, reach[bisect.bisect_right(starts, span[1])])
            if span[2] > covered:
                kept.append(span)
                furthest = span[2]
    return sorted(kept, key=lambda s: (s[1], s[2]))


def _places(text: str, phrase: str) -> Iterator[int]:
    """Every start of the phrase, as whole words, overlapping ones included."""
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def scan_text(text: bytes | None, rules: tuple[Rule, ...], phrases: dict[str, str]) -> dict:
    """Phrase places and rule detections of one text, with word positions."""
    words = alnum_words(text)
    padded = f" {b' '.join(words).decode()} "
    found = [(at, label) for phrase, label in phrases.items() for at in _places(padded, f" {phrase} ")]
    automaton, patterns = _compiled(rules)
    candidates = {i for _, numbers in automaton.iter(padded) for i in numbers}
    spans = drop_contained([(rules[i].priority, m.start() - 1, m.end(), i)
                            for i in sorted(candidates) for m in patterns[i].finditer(padded)])
    # Word positions: count blanks once, in order of place.
    places = sorted({at for at, _ in found} | {p for s in spans for p in s[1:3]})
    position, seen, last = {}, 0, 0
    for place in places:
        seen += padded.count(" ", last, place)
        position[place], last = seen, place
    return {
        "n_words": len(words),
        "phrases": [{"label": label, "word": position[at]} for at, label in sorted(found)],
        "detections": [{"rule": rules[i].name, "label": rules[i].label, "priority": priority,
                        "confidence": rules[i].confidence, "first_word": position[start],
                        "end_word": position[end]} for priority, start, end, i in spans],
    }


def scan_licenses(text: str | Column, rules: list[Rule] | None = None,
                  phrases: dict[str, str] | None = None) -> Column:
    """What a text column says about its licence, as one struct (``SCAN_TYPE``).

    ``phrases`` are lower-case words that count wherever they stand in a row.
    ``detections`` are the matches of ``rules`` that no other match suppresses;
    their words run from ``first_word`` up to, not including, ``end_word``.
    Null and empty texts have no words and no detections.
    """
    chosen = tuple(signature_rules() if rules is None else rules)
    plain = PHRASES if phrases is None else phrases

    @F.pandas_udf(SCAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan_text(t, chosen, plain) for t in texts],
                               columns=["n_words", "phrases", "detections"])

    return scan(utf8(text))


def license_score(scan: Column) -> Column:
    """The highest confidence of anything found, 0 when nothing was."""
    rules = F.array_max(F.transform(scan["detections"], lambda d: d["confidence"]))
    phrases = F.when(F.size(scan["phrases"]) > 0, PHRASE_CONFIDENCE)
    return F.coalesce(F.greatest(rules, phrases), F.lit(0.0))
