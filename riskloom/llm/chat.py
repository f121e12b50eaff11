"""Formatting conversations for training with any chat template.

A template is a function from turns to text and is treated as a black box.
Successive turn prefixes are rendered and consecutive outputs compared: what an
output adds to the one before is the new turn's span. An output that does not
begin with the one before shows a template that rewrites history.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
Template = Callable[[Turns], str]

SPAN = "struct<role:string,start:int,stop:int,text_start:int,text_stop:int>"


def escape(text: str) -> str:
    """One more backslash between ``<`` and ``|``, so no text holds a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def one_line(role: str) -> str:
    """The role without line breaks, which ``%0A`` stands for, and ``%25`` for a
    percent sign, so that every role can be read back."""
    return role.replace("%", "%25").replace("\n", "%0A")


def chatml(turns: Turns) -> str:
    """Turns between ``<|im_start|>`` and ``<|im_end|>``; a role is one line."""
    return "".join(f"<|im_start|>{escape(one_line(role))}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def turn_spans(turns: Turns, template: Template) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The whole rendering, each turn's span and the span of its text in it,
    and whether a later turn changed what earlier turns had rendered to.

    Where a turn's text stands is found by rendering the turn with two short
    trial texts: they differ exactly where the text begins.
    """
    before, spans, rewrites = "", [], False
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        start = len(before) if now.startswith(before) else len(commonprefix([before, now]))
        rewrites = rewrites or start < len(before)
        zero, one = (template([*turns[:i], (role, trial)]) for trial in "01")
        text_start = differs_at(zero, one, start)
        spans.append((start, len(now), text_start, len(now) - (len(zero) - text_start - 1)))
        before = now
    return before, spans, rewrites


def differs_at(a: str, b: str, start: int) -> int:
    """The first place from ``start`` on where the texts differ."""
    return start + len(commonprefix([a[start:], b[start:]]))


def format_conversations(df: DataFrame, template: Template = chatml) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``spans`` of its turns
    (code points, end exclusive) and ``rewrites_history``.

    Turns are ordered by ``turn``, ties by role and text; null roles and texts
    are empty; repeated rows stay repeated turns. When a template rewrites
    history the spans hold for the prefix that ended with their turn. Other
    columns are ignored; an empty table gives an empty table. A conversation is
    one text and so one row; rendering all its prefixes takes time that grows
    with its number of turns squared.
    """
    turns = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns")
    )
    kind = pa.list_(pa.struct([("role", pa.string()), *((x, pa.int32()) for x in ("start", "stop", "text_start", "text_stop"))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 50):
                batch = whole.slice(i, 50)
                made = []
                for rows in batch.column("turns").to_pylist():
                    pairs = [(x["role"], x["text"]) for x in rows]
                    formatted, spans, rewrites = turn_spans(pairs, template)
                    made.append((formatted, [dict(zip(("role", "start", "stop", "text_start", "text_stop"), (role, *span))) for (role, _), span in zip(pairs, spans)], rewrites))
                formatted, spans, rewrites = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), pa.array(formatted, pa.string()), pa.array(spans, kind), pa.array(rewrites, pa.bool_())],
                    names=["conv_id", "formatted", "spans", "rewrites_history"],
                )

    conv_type = df.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(run, f"conv_id {conv_type}, formatted string, spans array<{SPAN}>, rewrites_history boolean")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def read_role(line: Column) -> Column:
    """The role that ``one_line`` and ``escape`` made a line of."""
    return F.replace(F.replace(unescaped(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """What a trainer reads back from ``chatml`` renderings: per conversation
    the number of turns, SHA-256 of roles and texts, and length and SHA-256 of
    the assistant texts, which carry the loss."""

    def part(start: Column, stop: Column) -> Column:
        return F.substr(F.col("formatted"), start + 1, stop - start)

    read = formatted.select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        "rewrites_history",
        F.transform(
            "spans",
            lambda x: F.struct(
                read_role(F.regexp_extract(part(x["start"], x["text_start"]), r"(?s)^<\|im_start\|>(.*)\n$", 1)).alias("role"),
                unescaped(part(x["text_start"], x["text_stop"])).alias("text"),
            ),
        ).alias("turns"),
    ).withColumn(
        "loss", F.array_join(F.transform(F.filter("turns", lambda x: x["role"] == "assistant"), lambda x: x["text"]), "")
    )
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "rewrites_history",
    )
