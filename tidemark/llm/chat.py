"""Chat records of many layouts as canonical turns, and turns as training text.

A record's layout is known by a fingerprint: the hash of the nested field paths
that it fills. Each known fingerprint selects a declarative mapping to turns, so
one table may mix prompts with completions, instructions with inputs, and lists
of messages.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Field paths of one record layout, and the SQL expression of its turns."""

    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprint(self) -> str:
        return hashlib.sha256("\n".join(sorted(self.paths)).encode()).hexdigest()


def pair(user: str, assistant: str) -> str:
    return f"array(named_struct('role', 'user', 'text', {user}), named_struct('role', 'assistant', 'text', {assistant}))"


LAYOUTS = (
    Layout(("prompt", "completion"), pair("prompt", "completion")),
    Layout(("prompt", "response"), pair("prompt", "response")),
    Layout(("question", "answer"), pair("question", "answer")),
    Layout(("instruction", "output"), pair("instruction", "output")),
    Layout(("instruction", "input", "output"), pair("concat(instruction, '\\n\\n', input)", "output")),
    Layout(("messages[].role", "messages[].text"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.text))"),
    Layout(("messages[].role", "messages[].content"),
           "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(("conversations[].from", "conversations[].value"),
           "transform(conversations, m -> named_struct('role', "
           "decode(m.from, 'human', 'user', 'gpt', 'assistant', m.from), 'text', m.value))"),
)


def filled_paths(kind: DataType, name: str, value: Column) -> list[tuple[str, Column]]:
    """The leaf paths below a field, each with whether a record fills it; a list fills a path if any element does."""
    if isinstance(kind, StructType):
        return [x for f in kind.fields for x in filled_paths(f.dataType, f"{name}.{f.name}", value[f.name])]
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, StructType):
        def any_fills(i: int) -> Column:
            return F.exists(value, lambda element: filled_paths(kind.elementType, f"{name}[]", element)[i][1])
        inner = filled_paths(kind.elementType, f"{name}[]", F.lit(None))
        return [(path, any_fills(i)) for i, (path, _) in enumerate(inner)]
    return [(f"{name}[]" if isinstance(kind, ArrayType) else name, value.isNotNull())]


def canonical(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, name: str = "turns") -> DataFrame:
    """``records`` and their turns as a list of (role, text).

    Fields that no layout mentions don't count. A record whose layout is
    unknown has null turns. Null roles and texts become empty ones, so a list of
    messages also fits a layout if it lacks one of the fields everywhere.
    """
    known = {path for layout in layouts for path in layout.paths}
    paths = [x for f in records.schema.fields for x in filled_paths(f.dataType, f.name, F.col(f"`{f.name}`")) if x[0] in known]
    filled = F.array_compact(F.array(*(F.when(there, F.lit(path)) for path, there in sorted(paths, key=lambda x: x[0]))))
    fingerprint = F.sha2(F.array_join(filled, "\n"), 256)
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        if {path for path, _ in paths}.issuperset(layout.paths):
            fits = fingerprint == layout.fingerprint
            lists = {path.split("[].")[0] for path in layout.paths}
            if len(lists) == 1 and all("[]." in path for path in layout.paths):
                within = F.size(F.array_except(filled, F.array(*map(F.lit, layout.paths)))) == 0
                fits = fits | (F.col(lists.pop()).isNotNull() & within)
            turns = F.when(fits, F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    full = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn(name, full)


@dataclass(frozen=True)
class Template:
    """Marks around roles and texts, and all strings that texts mustn't contain as such.

    In a role or text, a control string gets a backslash after its first
    character, and one that already has some there gets one more. Taking one away
    from each restores the text exactly.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<|endoftext|>")
    learnt: str = "assistant"

    def places(self, before: str) -> str:
        """A pattern for the place after each control string's first character."""
        controls = (self.start, self.middle, self.end, *self.others)
        return "|".join(rf"(?<={re.escape(c[0])}){before}(?=\\*{re.escape(c[1:])})" for c in controls)

    def escaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self.places(""), r"\\")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self.places(r"\\"), "")


def formatted(records: DataFrame, template: Template = Template(), turns: str = "turns") -> DataFrame:
    """``records`` with ``formatted``, their training text, and ``mask``, which parts of it are learnt.

    ``mask`` lists the lengths of successive parts in code points: for each turn
    its opening, its text and its end. Only the texts of the learnt role are learnt.
    """
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(template.start), template.escaped(t["role"]), F.lit(template.middle)).alias("head"),
        template.escaped(t["text"]).alias("body"), (t["role"] == template.learnt).alias("learnt")))
    run = lambda length, learnt: F.struct(length.cast("int").alias("length"), learnt.alias("learnt"))
    return (records.withColumn("parts", parts)
            .withColumn("formatted", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(template.end))), ""))
            .withColumn("mask", F.flatten(F.transform("parts", lambda p: F.array(
                run(F.length(p["head"]), F.lit(False)), run(F.length(p["body"]), p["learnt"]),
                run(F.lit(len(template.end)), F.lit(False))))))
            .drop("parts"))


def read_back(texts: DataFrame, template: Template = Template()) -> DataFrame:
    """``texts`` with ``turns``, as (role, text, learnt), recovered from ``formatted`` and ``mask`` alone.

    The text is split at its marks, which takes one pass however many turns it has, and
    every part must have the length that the mask gives it. So the learnt texts are
    those under the mask; a mask that doesn't fit is an error.
    """
    pieces = F.split("formatted", re.escape(template.end))
    own = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece: Column, i: Column) -> Column:
        head, body = F.substring_index(piece, template.middle, 1), F.substring_index(piece, template.middle, -1)
        lengths = (F.length(head) + len(template.middle), F.length(body), F.lit(len(template.end)))
        fits = F.lit(True)
        for k, length in enumerate(lengths):
            fits = fits & F.get("mask", 3 * i + k)["length"].eqNullSafe(length)
        return F.struct(
            template.unescaped(F.substr(head, F.lit(len(template.start) + 1))).alias("role"),
            F.when(fits, template.unescaped(body)).otherwise(F.raise_error(F.lit("The mask doesn't fit the formatted text."))).alias("text"),
            F.get("mask", 3 * i + 1)["learnt"].alias("learnt"))

    return texts.withColumn("turns", F.transform(own, turn))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of formatted conversations, from rows (conv_id, turn, role, text).

    Rows go by turn, then role and text, nulls first; repeated rows stay. A
    conversation is one training text, so it has to fit in a task.
    """
    records = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    back = read_back(formatted(canonical(records)).select("conv_id", "formatted", "mask"))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: t["text"]), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(all_turns, 256).alias("turns_sha256"),
                       F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
