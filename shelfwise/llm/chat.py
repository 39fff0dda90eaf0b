r"""Chat records of many layouts to one marked-up format.

A record's layout is recognised by its fingerprint, a hash of those of its nested
field paths that any layout names. Each known fingerprint selects a declarative
mapping to canonical turns of role and text, so one table may mix prompt and
response pairs, instructions and message lists, with any other fields beside them.

Turns are written as ``<turn>role<turn-text>text</turn>`` and a line break. A
marker inside a role or text gets a backslash after its ``<``, and one that has
backslashes there gets one more, so taking one away restores the text exactly
and real markers stay unique. The output is a list of segments, each flagged as
counting towards the training loss or not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<turn>", "<turn-text>", "</turn>\n"
TURNS_TYPE = "array<struct<role: string, text: string>>"
FINGERPRINT_SEED = 42

#: Other names for the canonical roles.
ROLE_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
              "model": "assistant", "chatgpt": "assistant"}


def _text(record: Column, field: str) -> Column:
    return F.try_variant_get(record, f"$.{field}", "string")


def _exchange(*fields: tuple[str, str]) -> Callable[[Column], Column]:
    """One turn per named field: (role, field)."""
    return lambda record: F.array(*(
        F.struct(F.lit(role).alias("role"), _text(record, field).alias("text")) for role, field in fields))


def _messages(path: str, role: str, text: str) -> Callable[[Column], Column]:
    """A list of messages with a role and a text field each."""
    return lambda record: F.transform(
        F.try_variant_get(record, f"$.{path}", f"array<struct<{role}: string, {text}: string>>"),
        lambda m: F.struct(F.coalesce(F.element_at(_role_map(), m[role]), m[role]).alias("role"),
                           m[text].alias("text")))


def _role_map() -> Column:
    known = {**ROLE_NAMES, **{r: r for r in ("user", "assistant", "system", "tool")}}
    return F.create_map(*(F.lit(x) for pair in known.items() for x in pair))


def _instruction(record: Column) -> Column:
    """The instruction and its input, if any, as one user turn."""
    asked = F.concat_ws("\n\n", _text(record, "instruction"), F.nullif(_text(record, "input"), F.lit("")))
    return F.array(F.struct(F.lit("user").alias("role"), asked.alias("text")),
                   F.struct(F.lit("assistant").alias("role"), _text(record, "output").alias("text")))


def _no_turns(record: Column) -> Column:
    return F.array().cast(TURNS_TYPE)


#: Paths of known records, in order, with their mappings. ``[].x`` stands for the field x
#: of a list's items, and ``[]`` alone for a list without items.
RECORD_LAYOUTS: dict[str, Callable[[Column], Column]] = {
    "messages[].content, messages[].role": _messages("messages", "role", "content"),
    "messages[]": _no_turns,
    "conversations[].from, conversations[].value": _messages("conversations", "from", "value"),
    "conversations[]": _no_turns,
    "completion, prompt": _exchange(("user", "prompt"), ("assistant", "completion")),
    "prompt, response": _exchange(("user", "prompt"), ("assistant", "response")),
    "prompt, response, system": _exchange(("system", "system"), ("user", "prompt"), ("assistant", "response")),
    "answer, question": _exchange(("user", "question"), ("assistant", "answer")),
    "instruction, output": _instruction,
    "input, instruction, output": _instruction,
}
#: Tables with one turn per row: the columns they have, and those for order, role and text.
TURN_ROW_LAYOUTS = {
    "role, text, turn": ("turn", "role", "text"),
    "content, role, turn": ("turn", "role", "content"),
    "message_index, role, text": ("message_index", "role", "text"),
}


def fingerprint(paths: str) -> int:
    """The signed 64-bit hash of a layout's paths, as ``record_fingerprint`` gives it."""
    value = xxhash.xxh64_intdigest(paths.encode(), FINGERPRINT_SEED)
    return value - (1 << 64) if value >> 63 else value


def _known_paths(layouts: Iterable[str]) -> list[str]:
    return sorted({path for layout in layouts for path in layout.split(", ")})


def _has(record: Column, path: str) -> Column:
    """Whether a variant has a field at a path, be it null."""
    name, is_list, item = path.partition("[]")
    if not is_list:
        return F.try_variant_get(record, f"$.{name}", "variant").isNotNull()
    items = F.try_variant_get(record, f"$.{name}", "array<variant>")
    return F.exists(items, lambda i: _has(i, item[1:])) if item else F.size(items) == 0


def record_fingerprint(record: Column, layouts: Iterable[str] = tuple(RECORD_LAYOUTS)) -> Column:
    """Hash of the nested field paths of a variant that any of ``layouts`` names; other
    fields, types and values play no part."""
    return F.xxhash64(F.concat_ws(", ", *(F.when(_has(record, p), F.lit(p)) for p in _known_paths(layouts))))


def turns_of_json(record: str | Column,
                  layouts: dict[str, Callable[[Column], Column]] | None = None) -> Column:
    """The canonical turns of a JSON text column, by each record's own layout.

    Null for null texts, for what is not JSON and for unknown layouts, which
    ``unknown_layouts`` lists. A list without messages gives no turns.
    """
    known = RECORD_LAYOUTS if layouts is None else layouts
    value = F.try_parse_json(F.col(record) if isinstance(record, str) else record)
    found = record_fingerprint(value, known)
    turns = F.lit(None).cast(TURNS_TYPE)
    for paths, mapping in known.items():
        turns = F.when(found == fingerprint(paths), mapping(value)).otherwise(turns)
    return turns


def unknown_layouts(records: DataFrame, column: str) -> DataFrame:
    """``(shape, records)``: the nested field names of the JSON records that no layout
    fits, with their number; a null shape counts texts that are not JSON."""
    scalar = r"(?!OBJECT|ARRAY)[A-Z][A-Z0-9_ ]*(?:\([0-9, ]*\))?"
    shape = F.regexp_replace(F.schema_of_variant(F.try_parse_json(column)), f"(?<=ARRAY)<{scalar}>|: {scalar}", "")
    return (records.where(F.col(column).isNotNull() & turns_of_json(column).isNull())
            .groupBy(shape.alias("shape")).agg(F.count("*").alias("records")))


def turns_of_rows(rows: DataFrame, id_column: str) -> DataFrame:
    """``(id, turns)`` from a table with one turn per row, by the table's layout.

    Turns are in order of their number, null numbers last; equal numbers are
    ordered by role and text, and repeated rows stay. Rows with a null id form
    one conversation. Columns that no layout names are ignored.
    """
    shape = ", ".join(c for c in _known_paths(TURN_ROW_LAYOUTS) if c in rows.columns and c != id_column)
    known = {fingerprint(s): columns for s, columns in TURN_ROW_LAYOUTS.items()}
    if fingerprint(shape) not in known:
        raise ValueError(f"no layout for a table with the columns {shape}")
    order, role, text = map(F.col, known[fingerprint(shape)])
    turn = F.struct(order.isNull().alias("unnumbered"), order.alias("turn"), role.alias("role"),
                    text.alias("text"))
    return rows.groupBy(id_column).agg(F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_turns(turns: str | Column) -> Column:
    """Segments ``array<struct<text string, loss boolean>>`` of canonical turns.

    Joined, the texts are the formatted conversation. Only assistant texts count
    towards the loss. Null roles and texts are written as empty ones.
    """
    def segments(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        return F.array(
            F.struct(F.concat(F.lit(OPEN), escape(role), F.lit(MIDDLE)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(F.coalesce(turn["text"], F.lit(""))).alias("text"),
                     (role == "assistant").alias("loss")),
            F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))

    return F.flatten(F.transform(turns, segments))


def joined_text(segments: str | Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: str | Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    counted = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(counted, lambda s: unescape(s["text"])), "")


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted conversation, exactly as they went in."""
    written = F.filter(F.split(formatted, CLOSE), lambda t: t != "")

    def turn(text: Column) -> Column:
        parts = F.split(F.substring(text, len(OPEN) + 1, 2_147_483_647), MIDDLE)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(written, turn)
