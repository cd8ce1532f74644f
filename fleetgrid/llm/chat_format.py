"""Formatting conversations as training text.

A turn's content is a list of typed parts. A visitor flattens them in order:
text is kept, an image, audio clip or document becomes a placeholder, and its
reference and the number of tokens it will expand to are recorded. The turn is
set between control strings. The same strings inside a text are escaped with a
backslash after their first character, and one more where some stand there
already, so reading back restores every text exactly.

Training loss applies to the content of assistant turns. Null texts, parts and
roles are empty; turns are ordered by turn number, then role and content, nulls
first. Each turn is formatted on its own, so a conversation of any length is
never held in memory at once.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Control strings of this and of other common chat templates.
CONTROL = (TURN, SAYS, END, *PLACEHOLDERS.values(), "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>")
_TAILS = "|".join(sorted((re.escape(c[1:]) for c in CONTROL), key=len, reverse=True))
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*)({_TAILS})"), re.compile(rf"([<\[])(\\*)\\({_TAILS})")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.S)

PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
SEGMENT = ("segment string, loss_start int, loss_end int, tokens_added long, "
           "attachments array<struct<type:string,ref:string,tokens:long>>")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class Flatten:
    """Visits the parts of one turn; ``text`` and ``attachments`` are what it has met.

    An image takes a token per patch of ``patch`` pixels square, audio
    ``per_second`` tokens a second, a document ``per_page`` tokens a page.
    Unknown or missing measures count as 0 tokens, unknown types as text.
    """

    def __init__(self, patch: int = 28, per_second: float = 25.0, per_page: int = 1024):
        self.patch, self.per_second, self.per_page = patch, per_second, per_page
        self.done: list[str] = []
        self.plain: list[str] = []  # texts since the last attachment, escaped together as control strings may span them
        self.attachments: list[dict] = []

    @property
    def text(self) -> str:
        return "".join([*self.done, escape("".join(self.plain))])

    def visit(self, part: dict | None) -> None:
        part = part or {}
        getattr(self, f"visit_{part.get('type')}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.plain.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        sides = [math.ceil((part.get(k) or 0) / self.patch) for k in ("width", "height")]
        self._attach(part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, math.ceil((part.get("seconds") or 0) * self.per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part.get("pages") or 0) * self.per_page)

    def _attach(self, part: dict, tokens: int) -> None:
        self.done += escape("".join(self.plain)), PLACEHOLDERS[part["type"]]
        self.plain = []
        self.attachments.append({"type": part["type"], "ref": part.get("ref"), "tokens": tokens})


def format_turn(role: str | None, parts: list[dict | None] | None) -> dict:
    """One turn as text, with the span that carries loss (empty unless the assistant speaks)."""
    visitor = Flatten()
    for part in parts or []:
        visitor.visit(part)
    text = visitor.text
    head = f"{TURN}{escape(role or '')}{SAYS}"
    spoken = len(text) if role == "assistant" else 0
    return {"segment": f"{head}{text}{END}\n", "loss_start": len(head), "loss_end": len(head) + spoken,
            "tokens_added": sum(a["tokens"] for a in visitor.attachments), "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn in formatted text; placeholders stay in the text."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"))).cast(
        "array<struct<type:string,text:string>>")


def format_turns(turns: DataFrame) -> DataFrame:
    """Format every row of ``turns`` (conv_id, turn, role, parts); a conversation is its segments in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct([("segment", pa.string()), ("loss_start", pa.int32()), ("loss_end", pa.int32()),
                           ("tokens_added", pa.int64()),
                           ("attachments", pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()),
                                                               ("tokens", pa.int64())])))])
        for batch in batches:
            done = pa.array([format_turn(r.as_py(), p.as_py()) for r, p in zip(batch.column("role"), batch.column("parts"))],
                            kinds)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), batch.column("role"),
                                              *done.flatten()], names=["conv_id", "turn", "role", *(f.name for f in kinds)])

    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(run, f"conv_id long, turn long, role string, {SEGMENT}")


class _Digest:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, start: int, end: int) -> None:
        self.chars += len(segment)
        for role, text in read_turns(segment):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
        spoken = unescape(segment[start:end])
        self.loss_chars += len(spoken)
        self.loss.update(spoken.encode("utf-8", "surrogatepass"))

    def row(self) -> dict:
        return {"conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts and hashes of the turns and of the text that carries loss.

    Rows arrive sorted and pass one by one through running hashes, so a
    conversation that holds a large share of all turns takes no more memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        open_: _Digest | None = None
        for batch in batches:
            done = []
            for conv_id, *segment in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))):
                if open_ is None or open_.conv_id != conv_id:
                    if open_ is not None:
                        done.append(open_.row())
                    open_ = _Digest(conv_id)
                open_.add(*segment)
            yield pa.RecordBatch.from_pylist(done, kinds)
        if open_ is not None:
            yield pa.RecordBatch.from_pylist([open_.row()], kinds)

    return (segments.select("conv_id", "turn", "role", "segment", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "segment")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                             "formatted_chars long"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format plain-text turns (conv_id, turn, role, text) and report each conversation as read back."""
    return conversation_digests(format_turns(turns.withColumn("parts", text_part(F.col("text")))))
