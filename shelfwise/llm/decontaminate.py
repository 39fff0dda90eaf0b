"""Benchmark decontamination.

The test items are cut into windows of consecutive words. Their hashes go to
every task, which slides the same window over the training texts, verifies each
hash hit word by word, and marks the words of every true hit. Documents or
just the marked spans can then be removed.

A test set whose index fits a bound is broadcast whole. A larger one is cut into
groups. Each has a pass of its own, which is written before the next group is
read, so no process holds more than a few groups.
"""

from __future__ import annotations

import functools
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import LOWER_ALNUM, alnum_words, free_name, utf8
from shelfwise.sources.storage import checkpoint

HITS_TYPE = "struct<n_words: bigint, spans: array<struct<first: bigint, end: bigint>>, items: array<string>>"
#: Odd multiplier of the rolling window hash.
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Hash bits of the first, quick test.
FILTER_BITS = 20
#: Windows in one piece of an item at most; groups are made of whole pieces.
PIECE_WINDOWS = 4096
#: About the memory of one window in the index, besides 8 bytes a word.
WINDOW_BYTES = 400


class WindowIndex:
    """The windows of one group of items, by length, for lookups by hash."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.windows: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
        for item_id, text in items:
            words = alnum_words(text)
            size = min(window, len(words))
            for i in range(len(words) - size + 1 if size else 0):
                self.windows[tuple(words[i:i + size])].add(item_id)
        self.filters: dict[int, np.ndarray] = {}
        for words in self.windows:
            quick = self.filters.setdefault(len(words), np.zeros(1 << FILTER_BITS, bool))
            quick[_window_hashes(_word_hashes(list(words)), len(words)) >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word spans of all windows that occur, and the items they are from."""
        hashes, spans, items = _word_hashes(words), [], set()
        for size, quick in self.filters.items():
            if size > len(words):
                continue
            likely = np.flatnonzero(quick[_window_hashes(hashes, size) >> np.uint64(64 - FILTER_BITS)])
            for i in likely.tolist():
                found = self.windows.get(tuple(words[i:i + size]))
                if found is not None:
                    spans.append((i, i + size))
                    items |= found
        return merge_spans(spans), {i for i in items if i is not None}


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * FACTOR + hashes[i:i + len(total)]
    return total * FACTOR


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


@functools.lru_cache(maxsize=2)
def _index(_key: str, items: Broadcast, window: int) -> WindowIndex:
    return WindowIndex(items.value, window)


def _item_pieces(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """``(id, text, windows)``: pieces of the items that together have the same
    windows, and how many each has."""
    most = PIECE_WINDOWS

    @F.pandas_udf("array<struct<text: binary, windows: bigint>>")
    def cut(texts: pd.Series) -> pd.Series:
        rows = []
        for words in map(alnum_words, texts):
            n = max(len(words) - window + 1, min(len(words), 1))
            rows.append([{"text": b" ".join(words[i:i + most + window - 1]), "windows": min(most, n - i)}
                         for i in range(0, n, most)])
        return pd.Series(rows, dtype=object)

    return benchmark.select(F.col(id_column).cast("string").alias("id"),
                            F.explode(cut(utf8(text_column))).alias("piece")).select("id", "piece.*")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, into: str, text_column: str = "text",
                   item_id: str = "item_id", item_text: str = "text", window: int = 10,
                   max_broadcast_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with a struct column ``into`` (``HITS_TYPE``).

    ``n_words`` counts the text's words, ``spans`` are the merged word ranges
    inside any occurrence of an item's window, and ``items`` the ids, as
    strings, of the items whose windows occur, sorted. An item shorter than the
    window is one window itself; one without words never occurs. A null text
    has no words. Items with a null id mark words but are not listed. Repeated
    rows of either table change nothing else.

    ``max_broadcast_bytes`` is about the memory of the index that a task may
    hold. Above it, ``docs`` is scanned and written once per group of items.
    """
    spark = docs.sparkSession

    def search(text: Column, items: Broadcast) -> Column:
        key = uuid.uuid4().hex

        @F.pandas_udf(HITS_TYPE)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            index = _index(key, items, window)
            for texts in batches:
                rows = []
                for words in map(alnum_words, texts):
                    spans, found = index.hits(words)
                    rows.append((len(words), [{"first": a, "end": b} for a, b in spans], sorted(found)))
                yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

        return find(text)

    def sent(items: DataFrame) -> Broadcast:
        return spark.sparkContext.broadcast([(row.id, bytes(row.text)) for row in items.collect()])

    pieces = checkpoint(_item_pieces(benchmark, item_id, item_text, window))
    n_pieces, n_windows = pieces.agg(F.count("*"), F.coalesce(F.sum("windows"), F.lit(0))).first()
    groups = min(-(-n_windows * (WINDOW_BYTES + 8 * window) // max_broadcast_bytes), n_pieces)
    if groups <= 1:
        return docs.withColumn(into, search(utf8(text_column), sent(pieces)))
    before, new = free_name(docs, f"{into}_before"), free_name(docs, f"{into}_new")
    found = docs.withColumn(before, F.lit(None).cast(HITS_TYPE))
    for group in range(groups):
        items = sent(pieces.where(F.pmod(F.xxhash64("id", "text"), F.lit(groups)) == group))
        if items.value:
            found = checkpoint(found.withColumn(new, search(utf8(text_column), items))
                               .withColumn(before, _both(F.col(before), F.col(new))).drop(new))
        items.destroy()
    return found.withColumn(into, F.col(before)).drop(before)


def _both(before: Column, new: Column) -> Column:
    """The hits of two groups of items in one text; ``before`` is null at first."""
    spans = F.array_sort(F.concat(before["spans"], new["spans"]))
    return F.when(before.isNull(), new).otherwise(F.struct(
        new["n_words"].alias("n_words"), _merged(spans).alias("spans"),
        F.array_sort(F.array_union(before["items"], new["items"])).alias("items")))


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["end"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, all columns kept."""
    hits = free_name(docs, "hits")
    found = benchmark_hits(docs, benchmark, hits, text_column, **options)
    return found.where(F.size(F.col(hits)["spans"]) == 0).drop(hits)


def cut_words(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """The text without the given word ranges; what stands between words stays."""
    if text is None or not spans:
        return text
    raw = text.encode()
    flags = np.frombuffer(raw.translate(LOWER_ALNUM), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, end in spans:
        kept.append(raw[at:starts[first]])
        at = ends[end - 1]
    return b"".join([*kept, raw[at:]]).decode()


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                    **options) -> DataFrame:
    """``docs`` with every marked word range cut out of its text, all rows kept."""
    hits = free_name(docs, "hits")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, [(s["first"], s["end"]) for s in found])
                          for t, found in zip(texts, spans, strict=True)], dtype=object)

    found = benchmark_hits(docs, benchmark, hits, text_column, **options)
    return found.withColumn(text_column, cut(text_column, F.col(hits)["spans"])).drop(hits)
