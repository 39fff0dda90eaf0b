"""VIN matching against a plain search over all pairs."""

from __future__ import annotations

import random

from shelfwise.operators.matching import match_vins


def plain_edits(a: str, b: str) -> int | None:
    if a == b:
        return 0
    slips = {a[:i] + a[i + 1:] for i in range(len(a))}
    slips |= {a[:i] + a[i + 1:i + 2] + a[i:i + 1] + a[i + 2:] for i in range(len(a))}
    if b in slips or a in {b[:i] + b[i + 1:] for i in range(len(b))}:
        return 1
    return 1 if len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1 else None


def plain_matches(records: list[tuple], others: list[tuple]) -> list[tuple]:
    clean = [[(i, "".join(v.split()).upper()) for i, v in rows if v and v.split()] for rows in (records, others)]
    pairs = sorted((edits, i, j) for i, a in clean[0] for j, b in clean[1] if (edits := plain_edits(a, b)) is not None)
    used, out = (set(), set()), []
    for edits, i, j in pairs:
        if i not in used[0] and j not in used[1]:
            used[0].add(i)
            used[1].add(j)
            out.append((i, j, edits))
    return sorted(out)


def test_matches_equal_a_search_over_all_pairs(spark):
    """Made-up VINs over three letters, so that many are equal or one slip apart."""
    choose = random.Random(7)
    def vins(n: int) -> list[tuple]:
        return [(i, choose.choice([None, " ", "ab c", "".join(choose.choices("ABc", k=choose.randint(1, 7)))] + [
            "".join(choose.choices("abC", k=choose.randint(4, 7))) for _ in range(9)])) for i in range(n)]
    records, others = vins(70), vins(60)
    schema = "page_id long, vin string"
    found = match_vins(spark.createDataFrame(records, schema), spark.createDataFrame(others, schema)).collect()
    want = plain_matches(records, others)
    assert sorted(map(tuple, found)) == want
    assert {e for _, _, e in want} == {0, 1}


def test_no_records_match_nothing(spark):
    empty = spark.createDataFrame([], "page_id long, vin string")
    assert match_vins(empty, empty).count() == 0
