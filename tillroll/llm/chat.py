"""One training format for conversations that arrive in different layouts.

A table's layout is recognised by a fingerprint: the hash of its nested field
paths.  Each known fingerprint has a mapping that says where turns, roles and texts
are.  All conversations then use one template, in which control strings inside a
text are escaped so that they can be read back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
# What follows the opening bracket of a control string in common chat templates.
CONTROL = r"(?=\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Field paths that identify a layout, and its turns as an array of
    ``(turn, role, text)``; ``by_rows`` if every row holds one turn."""

    name: str
    paths: tuple[str, ...]
    turns: Callable[[], Column]
    by_rows: bool = False


def _turn(number: Column | int, role: Column | str, text: Column | str) -> Column:
    number = F.lit(number) if isinstance(number, int) else number
    return F.struct(number.cast("bigint").alias("turn"), (F.lit(role) if isinstance(role, str) else role).alias("role"),
                    (F.col(text) if isinstance(text, str) else text).alias("text"))


def _listed(column: str, role: str, text: str) -> Callable[[], Column]:
    return lambda: F.transform(column, lambda m, i: _turn(i, m[role], m[text]))


def _asked(question: Column, answer: str) -> Column:
    return F.array(_turn(0, "user", question), _turn(1, "assistant", answer))


LAYOUTS = (
    Layout("turn rows", ("role", "text", "turn"), lambda: F.array(_turn(F.col("turn"), F.col("role"), "text")), by_rows=True),
    Layout("messages", ("messages[].content", "messages[].role"), _listed("messages", "role", "content")),
    Layout("from and value", ("conversations[].from", "conversations[].value"), _listed("conversations", "from", "value")),
    Layout("instruction with input", ("input", "instruction", "output"), lambda: _asked(F.concat_ws(
        "\n\n", "instruction", F.when(F.col("input") != "", F.col("input"))), "output")),
    Layout("instruction", ("instruction", "output"), lambda: _asked(F.col("instruction"), "output")),
    Layout("prompt and completion", ("completion", "prompt"), lambda: _asked(F.col("prompt"), "completion")),
    Layout("prompt and response", ("prompt", "response"), lambda: _asked(F.col("prompt"), "response")),
)
# Names of other datasets' speakers.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, path: str = "") -> list[str]:
    """Every leaf of a schema, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name)]
    return field_paths(kind.elementType, f"{path}[]") if isinstance(kind, ArrayType) else [path]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layout_of(schema: StructType) -> Layout:
    """The first known layout whose fingerprint the schema has, other fields aside."""
    found = field_paths(schema)
    for layout in LAYOUTS:
        if fingerprint([p for p in found if p in layout.paths]) == fingerprint(layout.paths):
            return layout
    raise ValueError(f"no known conversation layout has the fields {found}")


def conversations(table: DataFrame, id_column: str) -> DataFrame:
    """``(id, turns)`` of a table in any known layout: turns in order, with canonical
    roles.  Missing roles and texts count as empty; turns without a number come first,
    and turns with the same number are ordered by role and text.  Rows without an id
    form one conversation."""
    layout = layout_of(table.schema)
    rows = table.select(F.col(id_column).alias("id"), layout.turns().alias("turns"))
    if layout.by_rows:
        rows = rows.groupBy("id").agg(F.flatten(F.collect_list("turns")).alias("turns"))
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    tidy = lambda t: F.struct(t["turn"].alias("turn"), F.coalesce(F.try_element_at(role, t["role"]), t["role"], F.lit("")).alias("role"),
                              F.coalesce(t["text"], F.lit("")).alias("text"))
    return rows.select("id", F.sort_array(F.transform(F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType)), tidy)).alias("turns"))


def escaped(text: Column) -> Column:
    """A backslash more after the opening bracket of anything that looks like a control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def formatted(table: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """``(id, segments)``: the formatted conversation in pieces ``(text, loss)``.

    The pieces joined are the text to train on; ``loss`` marks those whose tokens
    count, which are the assistant's texts.
    """
    def pieces(t: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(F.concat(F.lit(START), escaped(t["role"]), F.lit(MIDDLE)), F.lit(False)),
                       piece(escaped(t["text"]), t["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    return conversations(table, id_column).select("id", F.flatten(F.transform("turns", pieces)).alias("segments"))


def read_back(text: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    literal = lambda s: "".join("\\" + c if c in "|" else c for c in s)

    def turn(part: Column) -> Column:
        halves = F.split(part, literal(MIDDLE), 2)
        body = F.get(halves, 1)
        return F.struct(unescaped(F.get(halves, 0)).alias("role"),
                        unescaped(body.substr(F.lit(1), F.length(body) - len(END))).alias("text"))

    parts = F.split(text, literal(START))
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def format_report(table: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: the number and a digest
    of its turns, length and digest of the text that counts for the loss, and the
    formatted length."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    counted = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
    out = formatted(table).select("id", whole.alias("whole"), counted.alias("counted"))
    out = out.withColumn("turns", read_back(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(F.col("id").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                      F.length("counted").cast("bigint").alias("loss_chars"), F.sha2("counted", 256).alias("loss_sha256"),
                      F.length("whole").cast("bigint").alias("formatted_chars"))
