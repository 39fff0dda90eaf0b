"""Allow and block rules for URLs.

A rule is a host and the beginning of a path, such as ``example.com/en/``. It
fits the host itself and all its subdomains, and of all rules that fit a URL
the longest decides. Rule lists can hold millions of entries, so tasks do not
load them as objects: the 64-bit hashes of all rules lie in one sorted array in
a file that Spark ships to every executor and tasks map into memory. The few
candidate strings of each URL are looked up by binary search, a whole batch at
once, and a hash hit counts only when the stored rule is the same string.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_run_dir
from shelfwise.sources.storage import write_bytes

ALLOW, BLOCK = "allow", "block"
UPPER_TO_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased;
    empty for null URLs and those without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, *UPPER_TO_LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; empty like ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode())


def pack_rules(rules: list[tuple[str, str]]) -> bytes:
    """A header line, then sorted rule hashes, string offsets, verdicts and strings.

    Of rules for the same host and path, a blocking one wins.
    """
    verdicts: dict[str, str] = {}
    for rule, verdict in rules:
        if verdict not in (ALLOW, BLOCK) or "/" not in rule:
            raise ValueError(f"not a rule: {rule!r}, {verdict!r}")
        verdicts[rule] = BLOCK if BLOCK in (verdict, verdicts.get(rule)) else ALLOW
    ordered = sorted(verdicts, key=lambda r: (_digest(r), r))
    strings = [r.encode() for r in ordered]
    lengths = sorted({len(r) - r.index("/") for r in ordered})
    header = json.dumps({"rules": len(ordered), "path_lengths": lengths}).encode()
    header += b" " * (-(len(header) + 1) % 8) + b"\n"  # arrays start at a multiple of 8
    return b"".join([
        header, np.array([_digest(r) for r in ordered], "<u8").tobytes(),
        np.cumsum([0, *map(len, strings)], dtype="<u8").tobytes(),
        bytes(verdicts[r] == BLOCK for r in ordered), *strings])


class RuleTable:
    """The packed rules, mapped into memory."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        with Path(path).open("rb") as file:
            header = file.readline()
        about, at = json.loads(header), len(header)
        n = about["rules"]
        self.path_lengths = about["path_lengths"]
        self.digests = data[at:at + 8 * n].view("<u8")
        self.offsets = data[at + 8 * n:at + 16 * n + 8].view("<u8")
        self.blocks = data[at + 16 * n + 8:at + 17 * n + 8]
        self.strings = data[at + 17 * n + 8:]

    def string(self, i: int) -> bytes:
        return self.strings[int(self.offsets[i]):int(self.offsets[i + 1])].tobytes()

    def lookup(self, candidates: list[str]) -> dict[str, str]:
        """The verdicts of those candidates that are rules."""
        wanted = np.fromiter(map(_digest, candidates), np.uint64, len(candidates))
        found = {}
        places = np.searchsorted(self.digests, wanted)
        inside = places < len(self.digests)
        for k in np.flatnonzero(inside)[self.digests[places[inside]] == wanted[inside]].tolist():
            i, encoded = int(places[k]), candidates[k].encode()
            while i < len(self.digests) and self.digests[i] == wanted[k]:
                if self.string(i) == encoded:
                    found[candidates[k]] = BLOCK if self.blocks[i] else ALLOW
                i += 1
        return found


@functools.lru_cache(maxsize=4)
def _table(name: str) -> RuleTable:
    return RuleTable(SparkFiles.get(name))


def rule_candidates(host: str, path: str, path_lengths: list[int]) -> list[str]:
    """Every rule string that would fit, longest first."""
    labels = host.split(".") if host else []
    suffixes = [".".join(labels[i:]) for i in range(len(labels))]
    found = [suffix + path[:n] for suffix in suffixes for n in path_lengths if n <= len(path)]
    return sorted(found, key=len, reverse=True)


def ship_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> str:
    """Write the packed rules to shared storage, let Spark bring the file to
    every executor, and return its name there."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = f"{new_run_dir(spark, 'url_rules')}/{name}"
    write_bytes(spark, path, pack_rules(rules))
    spark.sparkContext.addFile(path)
    return name


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], into: str, url_column: str = "url",
               default: str = ALLOW) -> DataFrame:
    """``pages`` with a struct column ``into``: ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` are (host and path, ``allow`` or ``block``). ``rule`` is the
    longest that fits, or null, and then ``default`` is the verdict. Null URLs
    and those without ``://`` have an empty host and fit no rule.
    """
    name = ship_rules(pages.sparkSession, rules)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        table = _table(name)
        for hosts, paths in batches:
            candidates = [rule_candidates(h, p, table.path_lengths)
                          for h, p in zip(hosts, paths, strict=True)]
            found = table.lookup(list({c for row in candidates for c in row}))
            chosen = [next((c for c in row if c in found), None) for row in candidates]
            yield pd.DataFrame({"rule": pd.Series(chosen, dtype=object),
                                "verdict": [found.get(c, default) for c in chosen]})

    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    judged = judge(host, path)
    return pages.withColumn(into, F.struct(host.alias("host"), path.alias("path"),
                                           judged["rule"].alias("rule"),
                                           judged["verdict"].alias("verdict")))
