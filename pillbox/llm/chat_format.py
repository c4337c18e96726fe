"""Chat turns with typed parts written as training text.

The content of a turn is a list of parts: text, images, audio and documents.  A
visitor turns them into one text in which each attachment is a placeholder, and
records what it stands for and how many tokens the model will put there.  Control
strings inside the texts are escaped, so a turn can be neither faked nor ended by
what somebody wrote, and every text can be read back exactly.

A turn is formatted for itself.  The text of a conversation is that of its turns, in order.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The fields that a kind does not use are null.  Sizes are in pixels.
PART = "struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
SPAN = "struct<start: long, length: long>"
ATTACHMENT = "struct<kind: string, uri: string, position: long, tokens: long>"

# Control strings that common chat templates give a meaning to.
COMMON_CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")

SUMMARIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Template:
    """The marks of a turn, the roles that are learned, and the tokens that attachments take up."""
    turn: str = "<|turn|>"
    content: str = "<|content|>"
    end: str = "<|end|>"
    placeholders: dict[str, str] = field(default_factory=lambda: {
        "image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"})
    learned_roles: tuple[str, ...] = ("assistant",)
    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 768

    @functools.cached_property
    def marks(self) -> str:
        """A pattern for the place after the first character of each control string, escaped ones included."""
        controls = {*COMMON_CONTROLS, self.turn, self.content, self.end, *self.placeholders.values()}
        if any("\\" in c or len(c) < 2 for c in controls):
            raise ValueError("control strings need two characters and no backslash")
        first = defaultdict(list)
        for c in sorted(controls):
            first[c[0]].append(re.escape(c[1:]))
        return "|".join(rf"(?<={re.escape(c)})(?=\\*(?:{'|'.join(rest)}))" for c, rest in first.items())

    def escape(self, text: str) -> str:
        """The text with one more backslash after the first character of each control string."""
        return re.sub(self.marks, r"\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"(?:{self.marks})\\", "", text)


class ContentVisitor:
    """Writes the parts of one turn, in order, after `text`."""

    def __init__(self, template: Template, text: str, learned: bool):
        self.template, self.learned = template, learned
        self.written, self.length = [text], len(text)
        self.spans: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        method = getattr(self, f"visit_{part['kind']}", None)
        if method is None:
            raise ValueError(f"unknown kind of content part: {part['kind']!r}")
        method(part)

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit_text(self, part: dict) -> None:
        text = self.template.escape(part["text"] or "")
        if self.learned and text:
            self.spans.append({"start": self.length, "length": len(text)})
        self.write(text)

    def visit_image(self, part: dict) -> None:
        patch = self.template.image_patch
        self.attach(part, math.ceil((part["width"] or 1) / patch) * math.ceil((part["height"] or 1) / patch))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * self.template.audio_tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * self.template.tokens_per_page)

    def attach(self, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": part["kind"], "uri": part["uri"], "position": self.length, "tokens": max(1, tokens)})
        self.write(self.template.placeholders[part["kind"]])


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, loss_spans, attachments, attachment_tokens.

    `turns` has conv_id, turn, role and parts (an array of PART).  Loss spans are the
    texts of learned roles, attachments the placeholders with the tokens they
    expand to; both are given by their code points in `formatted`.  A null
    role counts as empty, and so do null texts, null parts and null lists of parts.  Unknown
    sizes count as the smallest.  Repeated rows are turns of their own.
    """
    schema = pa.schema([
        ("formatted", pa.string()), ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))),
        ("attachments", pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("position", pa.int64()),
                                            ("tokens", pa.int64())]))), ("attachment_tokens", pa.int64())])

    def format_turn(role: str | None, parts: list[dict] | None) -> dict:
        head = template.turn + template.escape(role or "") + template.content
        visitor = ContentVisitor(template, head, role in template.learned_roles)
        for part in parts or []:
            if part is not None:
                visitor.visit(part)
        visitor.write(template.end)
        return {"formatted": "".join(visitor.written), "loss_spans": visitor.spans, "attachments": visitor.attachments,
                "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)}

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turn(role, parts) for role, parts in zip(batch["role"].to_pylist(), batch["parts"].to_pylist())]
            done = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *done.columns], ["conv_id", "turn", *schema.names])

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("parts").cast(f"array<{PART}>")).mapInArrow(
        write, f"conv_id long, turn long, formatted string, loss_spans array<{SPAN}>, attachments array<{ATTACHMENT}>, attachment_tokens long")


def text_turns(conversations: DataFrame) -> DataFrame:
    """Turns whose content is one text (column `text`), as `format_turns` takes them."""
    nothing = {name: F.lit(None) for name in ("uri", "width", "height", "seconds", "pages")}
    part = F.struct(F.lit("text").alias("kind"), F.col("text"), *[v.alias(k) for k, v in nothing.items()])
    return conversations.select("conv_id", "turn", "role", F.array(part).cast(f"array<{PART}>").alias("parts"))


def read_turn(formatted: str, template: Template = Template()) -> tuple[str, str]:
    """The role and content of one formatted turn; placeholders stay in the content."""
    role, content = formatted.removeprefix(template.turn).removesuffix(template.end).split(template.content, 1)
    return template.unescape(role), template.unescape(content)


def conversation_summary(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, read back from its formatted turns in order: conv_id, n_turns, turns_sha256 (role and
    text of each turn, a line feed after each), loss_chars, loss_sha256 (all text under the loss spans,
    unescaped) and formatted_chars.

    Turns are read one after another, so a conversation may have any number of them.  Turns with
    one number are taken in the order of their formatted text.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def summary(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        all_turns, learned = hashlib.sha256(), hashlib.sha256()
        n = loss_chars = chars = 0
        for _, text, spans in turns:
            all_turns.update("{}\n{}\n".format(*read_turn(text, template)).encode())
            for span in spans:
                part = template.unescape(text[span["start"]:span["start"] + span["length"]])
                learned.update(part.encode())
                loss_chars += len(part)
            n += 1
            chars += len(text)
        return conv_id, n, all_turns.hexdigest(), loss_chars, learned.hexdigest(), chars

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))))
        summaries = (summary(conv_id, turns) for conv_id, turns in groupby(rows, itemgetter(0)))
        while some := list(islice(summaries, SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return (formatted.select("conv_id", "turn", "formatted", "loss_spans").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def format_summary(conversations: DataFrame) -> DataFrame:
    """Format all conversations (conv_id, turn, role, text) and summarise what the output holds."""
    return conversation_summary(format_turns(text_turns(conversations)))
