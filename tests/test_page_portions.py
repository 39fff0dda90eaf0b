"""Extraction tasks turn a few pages of a large batch into Python objects at a time."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T

from shelfwise.operators import extract as X
from shelfwise.operators import templates

PAGES = 3 * X.PAGES_AT_ONCE


class Pages:
    """Stands for a table of pages and gives back the function that its tasks would run."""

    schema = T.StructType().add("page_id", "long").add("url", "string")

    def select(self, *columns):
        return self

    def mapInArrow(self, function, schema):
        return function


def test_records_come_before_all_pages_of_a_batch_are_read():
    seen = []

    def rule(url, html):
        seen.append(url)
        return [(html,)]

    batch = pa.RecordBatch.from_pydict({"page_id": list(range(PAGES)), "url": [f"u{i}" for i in range(PAGES)],
                                        "html": ["<p>text</p>"] * PAGES})
    parts = X.run_extractor(Pages(), rule, [("text", T.StringType())])(iter([batch]))
    first = next(parts)
    assert len(seen) == first.num_rows == X.PAGES_AT_ONCE
    everything = [first, *parts]
    assert [i for part in everything for i in part.column("page_id").to_pylist()] == list(range(PAGES))


def test_texts_come_before_all_pages_of_a_batch_are_read():
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(PAGES)), "url": ["u"] * PAGES,
                                        "html": ["<p>text</p>"] * PAGES, "blocks": pa.array([None] * PAGES, pa.list_(pa.int64()))})
    parts = list(templates._own_texts(iter([batch])))
    assert [part.num_rows for part in parts] == [X.PAGES_AT_ONCE] * 3
    assert {row["text"] for part in parts for row in part.to_pylist()} == {"text"}
