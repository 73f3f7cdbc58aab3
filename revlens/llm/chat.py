"""Conversations written as training text, with attachments and a loss mask.

A message is a list of typed parts. A visitor writes its text parts and puts a
placeholder for each image, audio clip or document, noting what the attachment
is and how many tokens it will take once a model expands it. Turns are marked
by control strings; where a text itself holds one, or one that common models
know, a backslash after its first character keeps it from being read as such,
and reading back takes it away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_TYPE = ("array<struct<kind:string,text:string,ref:string,width:int,height:int,"
             "seconds:double,pages:int>>")
TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
# Control strings of this template and of common chat models.
CONTROLS = (TURN, BODY, END, *PLACEHOLDERS.values(), "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>",
            "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_RESTS = {first: "|".join(re.escape(c[1:]) for c in CONTROLS if c[0] == first)
          for first in sorted({c[0] for c in CONTROLS})}
_ESCAPE = re.compile("|".join(rf"{re.escape(a)}(?=\\*(?:{rest}))" for a, rest in _RESTS.items()))
_UNESCAPE = re.compile("|".join(rf"{re.escape(a)}\\(?=\\*(?:{rest}))" for a, rest in _RESTS.items()))
_READ = re.compile(re.escape(TURN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.DOTALL)


def escaped(text: str) -> str:
    """``text`` with a backslash more inside every control string."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return _UNESCAPE.sub(lambda m: m[0][0], text)


@dataclass
class Flattener:
    """Visits the parts of one message and writes them in order."""

    pixels_per_token: int = 28 * 28
    tokens_per_second: float = 12.5
    tokens_per_page: int = 600
    written: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.written.append(escaped(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part, -(-(part["width"] or 0) * (part["height"] or 0) // self.pixels_per_token))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, round((part["seconds"] or 0) * self.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.tokens_per_page)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content part: {part['kind']}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.written.append(PLACEHOLDERS[part["kind"]])
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "tokens": max(1, tokens)})


def _write_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        bodies, attachments = [], []
        for parts in batch["parts"]:
            flat = Flattener()
            for part in parts if parts is not None else ():
                if part is not None:
                    flat.visit(part)
            bodies.append("".join(flat.written))
            attachments.append(flat.attachments)
        yield batch.drop(columns="parts").assign(body=bodies, attachments=attachments)


def _join_turns(learn_from: str):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, masks = [], []
            for turns in batch["turns"]:
                written, mask, at = [], [], 0
                for turn in turns:
                    head = TURN + escaped(turn["role"]) + BODY
                    if turn["role"] == learn_from:
                        mask.append({"start": at + len(head), "length": len(turn["body"])})
                    written += (head, turn["body"], END)
                    at += len(head) + len(turn["body"]) + len(END)
                texts.append("".join(written))
                masks.append(mask)
            yield batch[["conv_id", "attachments"]].assign(formatted=texts, loss=masks)

    return join


def formatted(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss, attachments), one row for each conversation.

    ``messages`` has conv_id, turn, role and ``parts`` (see PART_TYPE). Turns
    go by ``turn``, null first, then by role and text, so ties and repeated
    rows have a fixed order and all stay. A null role or text is written as an
    empty one. ``loss`` has the (start, length) in characters of every body
    whose role is ``learn_from``; ``attachments`` are in the order of their
    placeholders, with their expanded ``tokens``. Other columns are not read.

    Texts are written turn by turn wherever the rows are; only the finished
    turns of a conversation meet, as they must to become one text.
    """
    attachment = "array<struct<kind:string,ref:string,tokens:bigint>>"
    turns = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.col("parts").cast(PART_TYPE).alias("parts"),
    ).mapInPandas(_write_turns, f"conv_id long, turn long, role string, body string, attachments {attachment}")
    return (turns.groupBy("conv_id")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attachments"))).alias("turns"))
            .withColumn("attachments", F.flatten(F.transform("turns", lambda t: t["attachments"])))
            .mapInPandas(_join_turns(learn_from), f"conv_id long, formatted string, "
                         f"loss array<struct<start:bigint,length:bigint>>, attachments {attachment}"))


def text_messages(rows: DataFrame) -> DataFrame:
    """Messages of one text part each, from rows (conv_id, turn, role, text)."""
    fields = {"kind": F.lit("text"), "text": F.col("text"), "ref": F.lit(None), "width": F.lit(None),
              "height": F.lit(None), "seconds": F.lit(None), "pages": F.lit(None)}
    part = F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return rows.select("conv_id", "turn", "role", part.cast(PART_TYPE).alias("parts"))


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation; placeholders stay in the text."""
    return [(unescaped(role), unescaped(body)) for role, body in _READ.findall(text)]


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, text, mask in zip(batch["conv_id"], batch["formatted"], batch["loss"], strict=True):
            turns, learned, chars = read_turns(text), hashlib.sha256(), 0
            for span in mask:
                body = unescaped(text[span["start"]:span["start"] + span["length"]])
                learned.update(body.encode())
                chars += len(body)
            whole = hashlib.sha256("".join(f"{role}\n{body}\n" for role, body in turns).encode())
            rows.append((conv_id, len(turns), whole.hexdigest(), chars, learned.hexdigest(), len(text)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars",
                                          "loss_sha256", "formatted_chars"])


def digests(conversations: DataFrame) -> DataFrame:
    """Per formatted conversation what reading it back gives: its turns and the text under
    the loss mask, as counts and SHA-256 digests, to compare with the source rows."""
    return conversations.select("conv_id", "formatted", "loss").mapInPandas(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                 "loss_sha256 string, formatted_chars long")
