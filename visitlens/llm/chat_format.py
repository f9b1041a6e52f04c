"""Chat turns with typed content parts, flattened into one marked-up text.

A turn's content is a list of parts: text, image, audio or document. A visitor
walks them in order. Text is written with its control strings escaped; every
attachment becomes one placeholder, and its reference and the tokens that the
placeholder will expand to are recorded beside it.

The output is one segment per turn. The segments of a conversation, joined in
order, are its formatted text, so even a conversation that holds a large part
of all rows is formatted and read back as a stream, never as one value.

Layout of a segment: ``<|turn|>role`` line break, content, ``<|end|>`` line
break. Every ``<`` that opens a control string inside a role or text gets a
``\\\\`` before it, as does every ``\\\\`` run before such a ``<``, which makes the
escape reversible. The loss mask covers the text of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"
#: Control strings of this and other common chat templates, as they open.
CONTROL = re.compile(r"(?<!\\)(\\*+)(<\||</?s>|<<SYS>>|\[/?INST\]|\Z)")
#: Tokens that an attachment's placeholder stands for, if its part doesn't say.
EXPANDED_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS_TYPE = "array<struct<type:string,text:string,uri:string,tokens:long>>"
SEGMENT_SCHEMA = (
    "conv_id long, position long, segment string, loss_start long, loss_end long, "
    "attachments array<struct<placeholder:string,type:string,uri:string,tokens:long>>, attachment_tokens long"
)


def escape(text: str) -> str:
    """Double the backslashes before each control string and before the text's end, and add one to the former."""
    return CONTROL.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


@dataclass
class PartVisitor:
    """Visits the parts of one turn and gathers its flat text and attachments.

    Texts that follow one another are escaped as one, since a control string
    may be cut over several parts.
    """

    first_attachment: int = 0
    texts: list[str] = field(default_factory=list)
    content: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        visit = self.visit_text if kind == "text" else self.visit_attachment
        visit(part)

    def visit_text(self, part: dict) -> None:
        self.texts.append(part["text"] or "")

    def end_text(self) -> None:
        self.content.append(escape("".join(self.texts)))
        self.texts = []

    def visit_attachment(self, part: dict) -> None:
        kind = part["type"]
        if kind not in EXPANDED_TOKENS:
            raise ValueError(f"unknown content part: {kind}")
        self.end_text()
        placeholder = f"<|{kind}:{self.first_attachment + len(self.attachments)}|>"
        tokens = EXPANDED_TOKENS[kind] if part["tokens"] is None else part["tokens"]
        self.content.append(placeholder)
        self.attachments.append({"placeholder": placeholder, "type": kind, "uri": part["uri"], "tokens": tokens})


def format_turn(role: str, parts: list[dict], first_attachment: int = 0) -> tuple[str, int, int, list[dict]]:
    """The segment, the start and end of its loss mask, and its attachments."""
    visitor = PartVisitor(first_attachment)
    for part in parts:
        visitor.visit(part)
    visitor.end_text()
    head = f"{TURN}{escape(role)}\n"
    content = "".join(visitor.content)
    start = len(head)
    return head + content + END, start, start + len(content) if role == "assistant" else start, visitor.attachments


def read_turn(segment: str) -> tuple[str, str]:
    """Role and content of a segment, unescaped; placeholders stay in the content."""
    if not (segment.startswith(TURN) and segment.endswith(END)):
        raise ValueError("not a formatted turn")
    role, _, content = segment[len(TURN) : -len(END)].partition("\n")
    return unescape(role), unescape(content)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted segment per turn, in turn order within each conversation.

    ``turns`` has conv_id, turn, role and either ``parts`` or ``text``; a null
    text is empty, a null role is an empty role, null turns come first, and
    turns with equal numbers are ordered by role and text. Line breaks in a
    role become spaces. Repeated rows stay. A part of an unknown type stops the
    job with ValueError, since its content can't be placed. The result is partitioned by
    conversation and sorted by (conv_id, position).
    """
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts").cast(PARTS_TYPE), F.array().cast(PARTS_TYPE))
    else:
        text = F.struct(F.lit("text"), F.coalesce("text", F.lit("")), F.lit(None).cast("string"), F.lit(None).cast("long"))
        parts = F.array(text).cast(PARTS_TYPE)
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), parts.alias("parts"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        current, position, attached = object(), 0, 0
        for batch in batches:
            out = []
            for conv, role, parts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "parts"))):
                if conv != current:
                    current, position, attached = conv, 0, 0
                segment, start, end, attachments = format_turn(role, parts, attached)
                out.append((conv, position, segment, start, end, attachments, sum(a["tokens"] for a in attachments)))
                position += 1
                attached += len(attachments)
            schema = schema or _arrow_schema()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return ordered.mapInArrow(write, SEGMENT_SCHEMA)


def _arrow_schema() -> pa.Schema:
    attachment = pa.struct([("placeholder", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())])
    return pa.schema(
        [
            ("conv_id", pa.int64()),
            ("position", pa.int64()),
            ("segment", pa.string()),
            ("loss_start", pa.int64()),
            ("loss_end", pa.int64()),
            ("attachments", pa.list_(attachment)),
            ("attachment_tokens", pa.int64()),
        ]
    )


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, attachment_tokens long"
)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted segments back and digest each conversation.

    ``segments`` must keep the partitions and order of ``format_conversations``.
    The digests cover the unescaped turns and, apart, the text under the loss
    mask. Memory holds one turn at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
            + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("attachment_tokens", pa.int64())]
        )
        open_conversation, done = None, []

        def close() -> None:
            conv, n, turns, chars, loss, formatted, tokens = open_conversation
            done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), formatted, tokens))

        columns = ("conv_id", "segment", "loss_start", "loss_end", "attachment_tokens")
        for batch in batches:
            for conv, segment, start, end, tokens in zip(*(batch.column(c).to_pylist() for c in columns)):
                if open_conversation is None or open_conversation[0] != conv:
                    if open_conversation:
                        close()
                    open_conversation = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, text = read_turn(segment)
                masked = unescape(segment[start:end])
                open_conversation[1] += 1
                open_conversation[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                open_conversation[3] += len(masked)
                open_conversation[4].update(masked.encode("utf-8", "surrogatepass"))
                open_conversation[5] += len(segment)
                open_conversation[6] += tokens
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done.clear()
        if open_conversation:
            close()
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    return segments.mapInArrow(read, DIGEST_SCHEMA)
