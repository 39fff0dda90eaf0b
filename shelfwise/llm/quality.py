"""Text statistics and a learned decision list over them.

The list is learned by sequential covering from documents labelled good or bad.
A rule is a conjunction of thresholds, such as "at least 0.2 symbols a
character and at most 3 words a line". It grows by the threshold with the best
information gain on two thirds of the labelled rows, and is cut back to the
beginning that does best on the other third. The rows that it covers are set
aside, and the next rule is learned from the rest. The finished list is one
ordered conditional expression, so applying it is an ordinary projection.

Labelled rows are first counted per combination of threshold bins, so each
learning step reads a small table whatever the number of labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.storage import checkpoint

OTHER_BLANKS = "\t\n\x0b\f\r"
SYMBOL = "[#*$%&|<>]"
CAPITAL = "[A-Z]"
REPEAT_WINDOW = 5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _times_found(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _covered_words(sorted_starts: Column) -> Column:
    """Words inside windows with these starts, each word once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(
        sorted_starts, start,
        lambda done, at: F.struct((at + REPEAT_WINDOW).alias("end"), (
            done["words"] + at + REPEAT_WINDOW - F.greatest(at, done["end"])).alias("words")),
        lambda done: done["words"])


def _repeated_starts(windows: Column) -> Column:
    """Sorted starts of all windows that occur twice or more."""
    def neighbours(ordered: Column) -> Column:
        return F.arrays_zip(F.slice(ordered, 1, F.size(ordered) - 1).alias("a"),
                            F.slice(ordered, 2, F.size(ordered) - 1).alias("b"))

    placed = F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at")))
    equal = F.filter(_let(F.sort_array(placed), neighbours),
                     lambda pair: pair["a"]["window"] == pair["b"]["window"])
    return F.sort_array(F.array_distinct(F.flatten(
        F.transform(equal, lambda pair: F.array(pair["a"]["at"], pair["b"]["at"])))))


def repeated_words(words: Column) -> Column:
    """Words of an array inside five-word windows that it holds twice or more."""
    def windows(hashes: Column) -> Column:
        return F.transform(
            F.slice(hashes, 1, F.size(hashes) - (REPEAT_WINDOW - 1)),
            lambda first, at: F.xxhash64(first, *(hashes[at + i] for i in range(1, REPEAT_WINDOW))))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            _covered_words(_repeated_starts(found)))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= REPEAT_WINDOW, 0).otherwise(
        _let(_let(hashes, windows), count))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and counts of each text; all counts are 0 for null and wordless texts.

    Words are runs of characters other than ASCII white space. ``word_chars``
    are their characters, ``n_capitals`` counts A to Z and ``n_marks``
    exclamation marks.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    spaced = F.when(text.rlike(r"[\x09\x0B-\x0D]"), F.translate(text, OTHER_BLANKS, " " * 5)
                    ).otherwise(F.replace(text, F.lit("\n"), F.lit(" ")))

    def by_word(pieces: Column) -> Column:
        # Every blank ends a piece, so there is one piece more than blanks.
        return _let(F.array_remove(pieces, ""), lambda words: F.struct(
            F.size(words).alias("n_words"), (F.size(pieces) - 1).alias("n_blanks"),
            repeated_words(words).alias("n_repeat_words")))

    counted = docs.select(
        F.col(id_column).alias("id"), _let(F.split(spaced, " "), by_word).alias("by_word"),
        F.char_length(text).alias("n_chars"), _times_found(text, SYMBOL).alias("n_symbols"),
        _times_found(text, CAPITAL).alias("n_capitals"), _times_found(text, "!").alias("n_marks"),
        repeated_lines(text).alias("n_dup_lines"))
    counts = {"n_words": F.col("by_word.n_words"), "n_repeat_words": F.col("by_word.n_repeat_words"),
              "word_chars": F.col("n_chars") - F.col("by_word.n_blanks"),
              **{c: F.col(c) for c in ("n_symbols", "n_capitals", "n_marks", "n_dup_lines")}}
    return counted.select("id", *(count.cast("long").alias(name) for name, count in counts.items()))


def _per(count: str, whole: str) -> Column:
    return F.coalesce(F.col(count) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


#: What rules may test, from the counts of ``text_statistics``.
FEATURES: dict[str, Callable[[], Column]] = {
    "words": lambda: F.col("n_words").cast("double"),
    "characters a word": lambda: _per("word_chars", "n_words"),
    "symbols a character": lambda: _per("n_symbols", "word_chars"),
    "capitals a character": lambda: _per("n_capitals", "word_chars"),
    "marks a word": lambda: _per("n_marks", "n_words"),
    "repeated lines a word": lambda: _per("n_dup_lines", "n_words"),
    "repeated words a word": lambda: _per("n_repeat_words", "n_words"),
}


@dataclass(frozen=True)
class Threshold:
    feature: str
    at_least: bool
    value: float

    def holds(self) -> Column:
        feature = FEATURES[self.feature]()
        return feature >= self.value if self.at_least else feature < self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def _all(conditions: list[Column]) -> Column:
    joined = F.lit(True)
    for condition in conditions:
        joined = joined & condition
    return joined


def rejected_by(rules: list[Rule]) -> Column:
    """The decision list: the number of the first rule that a row meets, else null."""
    decision = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        decision = decision.when(_all([t.holds() for t in rule]), F.lit(i))
    return decision


def _cuts_reached(value: Column, cuts: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value)) if cuts else F.lit(0)


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    """First-order information gain of narrowing a rule to ``bad`` and ``good`` rows."""
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                label_column: str = "quality", cuts: int = 24,
                min_precision: float = 0.95, min_rows: int = 5) -> list[Rule]:
    """Rules for bad rows (label 0) from ``text_statistics`` and labels.

    A rule is kept when at least ``min_precision`` of the held-back rows that it
    covers are bad, and it covers ``min_rows`` rows. Learning ends with the first rule that
    fails this. Null ids and labels are ignored, and repeated labels count again. Without
    bad rows the list is empty and rejects nothing.
    """
    labelled = statistics.join(labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
                               .where("label IS NOT NULL"), "id")
    features = checkpoint(labelled.select(
        (F.col("label") == 0).alias("bad"), (F.pmod(F.xxhash64("id"), F.lit(3)) == 0).alias("held_back"),
        *(make().alias(name) for name, make in FEATURES.items())))
    steps = [i / (cuts + 1) for i in range(1, cuts + 1)]
    found = features.agg(*(
        F.percentile_approx(F.when(F.col("bad") == bad, F.col(f"`{name}`")), steps).alias(f"{name} {bad}")
        for name in FEATURES for bad in (True, False))).first()
    values = {name: sorted({v for bad in (True, False) for v in found[f"{name} {bad}"] or []})
              for name in FEATURES}

    # A row's bin is the number of cut values that it reaches, so a threshold is a bin number.
    places = {name: i for i, name in enumerate(FEATURES)}
    bins = F.array(*(_cuts_reached(F.col(f"`{name}`"), cut) for name, cut in values.items()))
    table = checkpoint(features.groupBy("held_back", bins.alias("bins")).agg(
        F.sum(F.col("bad").cast("int")).alias("bad"),
        F.sum((~F.col("bad")).cast("int")).alias("good")))

    def binned(t: Threshold) -> Column:
        reached = F.col("bins")[places[t.feature]] > values[t.feature].index(t.value)
        return reached if t.at_least else ~reached

    rules: list[Rule] = []
    rest = table
    while True:
        grown = _grow(rest.where("NOT held_back"), values, binned)
        pruned = _prune(rest.where("held_back"), grown, binned, min_precision, min_rows) if grown else ()
        if not pruned:
            break
        rules.append(pruned)
        rest = rest.where(~_all(list(map(binned, pruned))))
    return rules


def _grow(rows: DataFrame, values: dict[str, list[float]], binned: Callable[[Threshold], Column]) -> Rule:
    """Add the threshold with the best gain until none gains or no good row is left."""
    rule: list[Threshold] = []
    while True:
        # One row per feature and bin, however many rows there are.
        histogram = (rows.select("bad", "good", F.posexplode("bins").alias("place", "bin"))
                     .groupBy("place", "bin").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect())
        whole = tuple(sum(r[k] for r in histogram if r.place == 0) for k in ("bad", "good"))
        if not all(whole):
            break
        best, best_gain = None, 0.0
        for place, (name, cut) in enumerate(values.items()):
            own = [r for r in histogram if r.place == place]
            for i, value in enumerate(cut):
                above = tuple(sum(r[k] for r in own if r.bin > i) for k in ("bad", "good"))
                below = tuple(w - a for w, a in zip(whole, above, strict=True))
                for at_least, count in ((True, above), (False, below)):
                    if (gain := _gain(*count, *whole)) > best_gain:
                        best, best_gain = Threshold(name, at_least, value), gain
        if best is None:
            break
        rule.append(best)
        rows = rows.where(binned(best))
    return tuple(rule)


def _prune(rows: DataFrame, rule: Rule, binned: Callable[[Threshold], Column], min_precision: float,
           min_rows: int) -> Rule:
    """The beginning of the rule that does best on held-back rows, or none."""
    beginnings = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*(F.coalesce(F.sum(F.when(_all(list(map(binned, b))), F.col(k))), F.lit(0))
                        for b in beginnings for k in ("bad", "good"))).first()
    tested = list(zip(counts[::2], counts[1::2], strict=True))
    best = max(range(len(rule)), key=lambda i: (tested[i][0] - tested[i][1]) / max(sum(tested[i]), 1))
    bad, good = tested[best]
    return beginnings[best] if bad + good >= min_rows and bad >= min_precision * (bad + good) else ()
