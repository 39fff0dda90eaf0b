"""Exact token counts of whole texts.

Counts equal those of the tokenizer library on the whole text. The tokenizer
must split at white space before it merges (a byte-level BPE does), because two
facts about such tokenizers carry the method:

* A single blank between two visible characters always starts a new piece, and
  pieces are tokenized independently. Ordinary texts are cut there, and the
  library encodes each distinct piece only once per task.
* Where two encodings of overlapping stretches both start a piece at the same
  place, they agree from there on. Huge texts are encoded chunk by chunk, each
  overlapping the one before, and spliced at such a common boundary, away from
  the end of the earlier chunk where a cut can still change pieces. Without
  one, the overlap is widened and the chunk encoded again.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A blank between two visible characters.
PIECE_START = re.compile(r" (?=\S)(?<=\S )")
#: Between a letter and a following character that belongs to no word.
WORD_END = re.compile(r"(?<=[^\W\d_])(?=[^\w\s])")
#: Distinct pieces remembered per Python worker.
MAX_REMEMBERED = 1_000_000


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@functools.cache
def _remembered(path: str) -> dict[str, int]:
    return {}


def _end_margin(tokenizer: Tokenizer) -> int:
    """Characters before the end of a chunk that later text can still change: a
    special token cut in two, or a short ending such as 're."""
    special = [len(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return max([8, *special]) + 2


def _piece_starts(encoding) -> dict[int, int]:
    """Where each piece starts, with the number of tokens before it."""
    starts, last = {}, None
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
        if word != last or word is None:
            starts.setdefault(begin, i)
        last = word
    return starts


def count_huge_text(text: str, tokenizer: Tokenizer, chunk: int, overlap: int) -> int:
    """Tokens of a text, encoded in overlapping chunks of ``chunk`` characters."""
    margin, total = _end_margin(tokenizer), 0
    begin, end = 0, min(chunk, len(text))
    encoding = tokenizer.encode(text[begin:end], add_special_tokens=False)
    first = 0  # tokens of this chunk that were counted with the one before
    while end < len(text):
        starts = {begin + at: n for at, n in _piece_starts(encoding).items() if n >= first}
        known, width = min(starts, default=begin), overlap
        while True:
            # Never start before the last splice: from there the text is in step.
            next_begin = max(end - width, known)
            next_end = min(next_begin + max(chunk, 2 * width), len(text))
            following = tokenizer.encode(text[next_begin:next_end], add_special_tokens=False)
            common = [next_begin + at for at in _piece_starts(following)
                      if next_begin + at in starts and next_begin + at < end - margin]
            if common:
                break
            width *= 2
        splice = max(common)
        total += starts[splice] - first
        first = _piece_starts(following)[splice - next_begin]
        begin, end, encoding = next_begin, next_end, following
    return total + len(encoding) - first


def _pieces(text: str) -> list[str]:
    head, *rest = PIECE_START.split(text)
    return [head, *(" " + piece for piece in rest)]


@functools.cache
def _byte_alphabet() -> dict[int, int]:
    """The visible character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 bytes stand for themselves, the others follow from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: 256 + i for i, b in enumerate(others)}


def _count_pieces(pieces: set[str], tokenizer: Tokenizer, known: dict[str, int]) -> None:
    """Add the token counts of new pieces to ``known``.

    A piece is cut further where a word meets other characters. Plain words go
    straight to the merge table, which skips the pipeline around it.
    """
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cut = {piece: [piece] if any(s in piece for s in special) else WORD_END.split(piece)
           for piece in pieces}
    parts = {part for found in cut.values() for part in found if part not in known}
    words = {part for part in parts if part.removeprefix(" ").isalpha() and part not in special}
    merge, alphabet = tokenizer.model.tokenize, _byte_alphabet()
    for word in words:
        known[word] = len(merge(word.encode().decode("latin-1").translate(alphabet)))
    others = list(parts - words)
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    known.update(zip(others, map(len, encoded), strict=True))
    for piece, found in cut.items():
        if len(found) > 1:
            known[piece] = sum(map(known.__getitem__, found))


def _count_ordinary(texts: list[str], path: str) -> list[int]:
    known = _remembered(path)
    if len(known) > MAX_REMEMBERED:
        known.clear()
    split = [_pieces(text) for text in texts]
    _count_pieces({p for pieces in split for p in pieces if p not in known}, _tokenizer(path), known)
    return [sum(map(known.__getitem__, pieces)) for pieces in split]


def count_tokens(text: str | Column, tokenizer_path: str, chunk: int = 32_768,
                 overlap: int = 256, batch: int = 256) -> Column:
    """The number of tokens of a text column under a ``tokenizer.json`` file.

    No begin, end or other special tokens are added, and nothing is cut or
    padded. Special strings inside a text count as the library counts them.
    Null and empty texts have 0 tokens. Texts over ``2 * chunk`` characters are
    encoded in overlapping chunks. Every worker reads the file from the same path.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            counts = []
            for at in range(0, len(texts), batch):
                part = [t or "" for t in texts.iloc[at:at + batch]]
                ordinary = iter(_count_ordinary([t for t in part if len(t) <= 2 * chunk],
                                                tokenizer_path))
                counts += [next(ordinary) if len(t) <= 2 * chunk
                           else count_huge_text(t, _tokenizer(tokenizer_path), chunk, overlap)
                           for t in part]
            yield pd.Series(counts, dtype="int64")

    return count(F.col(text) if isinstance(text, str) else text)
