"""Format conversations for training: one marked segment per turn, read back without loss.

A message is a list of typed parts. A visitor writes text parts with their control strings
escaped and puts a numbered placeholder for every image, audio clip and document, recording
which attachment it stands for and how many tokens it will expand to.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "[TURN]", "[BODY]", "</s>"
# Strings that mean something to this template or to the instruction formats that models are trained on.
CONTROL = (TURN, BODY, END, "<s>", "<unk>", "[INST]", "[/INST]", "[IMAGE:", "[AUDIO:", "[DOCUMENT:")
_ESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in CONTROL))
_UNESCAPE = re.compile("|".join(f"(?<={re.escape(c[0])})\\\\(\\\\*)(?={re.escape(c[1:])})" for c in CONTROL))

PARTS = "array<struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>>"
SEGMENTS = (
    "formatted string, loss_start int, loss_end int, "
    "attachments array<struct<placeholder:string, type:string, uri:string, tokens:int>>"
)


def escape(text: str) -> str:
    """Put one backslash after the first character of every control string, already escaped ones included."""
    return _ESCAPE.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that escape() was given."""
    return _UNESCAPE.sub(lambda m: m[0][1:], text)


@dataclass
class PartVisitor:
    """Flattens the parts of one message in their order."""

    patch: int = 28  # image pixels per token, each way
    audio_rate: float = 12.5  # tokens per second
    page_tokens: int = 1024
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        kind = (part.get("type") or "text").lower()
        return getattr(self, f"visit_{kind}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        across, down = (math.ceil((part.get(k) or self.patch) / self.patch) for k in ("width", "height"))
        return self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> str:
        return self._attach("audio", part, math.ceil((part.get("seconds") or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> str:
        return self._attach("document", part, (part.get("pages") or 1) * self.page_tokens)

    def visit_unknown(self, part: dict) -> str:
        raise ValueError(f"unknown kind of content part: {part.get('type')}")

    def _attach(self, kind: str, part: dict, tokens: int) -> str:
        placeholder = f"[{kind.upper()}:{len(self.attachments)}]"
        self.attachments.append({"placeholder": placeholder, "type": kind, "uri": part.get("uri"), "tokens": int(tokens)})
        return placeholder


def text_parts(text) -> F.Column:
    """A plain text column as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string, text:string>>"
    )


def format_turns(messages: DataFrame, parts_column: str = "parts", learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add each message's formatted segment, the span of it under the loss mask, and its attachments.

    messages has `role` and parts_column, an array of structs with `type` (text, image, audio or
    document) and whichever fields of PARTS its kind uses. A conversation's formatted text is its
    segments in order of turn, so a conversation of any length needs no more room than its longest message.
    The loss span (character offsets, null for other roles) holds the text of the roles in learn_from.
    Null roles, texts and part lists are empty. Rows are neither dropped nor merged; columns named
    like the new ones are replaced.
    """
    new = {"formatted", "loss_start", "loss_end", "attachments"}
    kept = [c for c in messages.columns if c not in new]
    messages = messages.select(*kept)
    carried = [c for c in kept if c != parts_column]
    schema = ", ".join([*(f"`{c}` {messages.schema[c].dataType.simpleString()}" for c in carried), SEGMENTS])

    def segment(role: str | None, parts) -> tuple:
        visitor = PartVisitor()
        head = f"{TURN}{escape(role or '')}{BODY}"
        body = "".join(visitor.visit(p) for p in (parts if parts is not None else ()) if p is not None)
        span = (len(head), len(head) + len(body)) if role in learn_from else (None, None)
        return head + body + END, *span, visitor.attachments

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [segment(r, p) for r, p in zip(batch["role"], batch[parts_column])]
            made = pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end", "attachments"], index=batch.index)
            yield pd.concat([batch[carried], made.astype({"loss_start": "Int32", "loss_end": "Int32"})], axis=1)

    return messages.mapInPandas(run, schema)


def read_segment(formatted: str) -> tuple[str, str]:
    """(role, text) of one formatted segment; placeholders stay in the text."""
    head, _, rest = formatted.partition(BODY)
    return unescape(head[len(TURN) :]), unescape(rest[: -len(END)])


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them, one row per conv_id.

    Turns are read in order of (turn, role, segment). Each task streams its sorted rows and keeps
    only running digests, so a conversation may be longer than memory. turns_sha256 covers role,
    newline, text, newline of each turn; loss_sha256 all text under the loss mask.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def finished() -> list:
            turns, all_text, loss_chars, loss, chars = state
            return [current[0], turns, all_text.hexdigest(), loss_chars, loss.hexdigest(), chars]

        for batch in batches:
            done = []
            starts = batch["loss_start"].astype("Int64")
            ends = batch["loss_end"].astype("Int64")
            for key, formatted, a, b in zip(batch["conv_id"], batch["formatted"], starts, ends):
                key = (None if pd.isna(key) else int(key),)
                if key != current:
                    if current is not None:
                        done.append(finished())
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = read_segment(formatted)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                if not pd.isna(a):
                    learned = unescape(formatted[a:b])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(formatted)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current is not None:
            yield pd.DataFrame([finished()], columns=columns).astype({"conv_id": "Int64"})

    return (
        segments.select(F.col("conv_id").cast("long"), "turn", "role", "formatted", "loss_start", "loss_end")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "formatted")
        .mapInPandas(
            run,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
