"""Conversations as text for training, with a mask of what the assistant said.

A conversation is rendered whole and encoded once, with the offsets of its
tokens. The turns' places in the text are known from rendering. Both lists are
sorted, so a binary search finds the tokens of a turn. The template's marks are
single tokens: no token lies across the edge of a turn's text.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, SAYS, END = "<|im_start|>", "<|im_says|>", "<|im_end|>"

LEARNED = "assistant"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``, and one more where backslashes stand between the two already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A conversation's text, and where each turn's own text stands in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SAYS}", escape(text)
        parts += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    found = re.findall(f"{re.escape(START)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", text, re.DOTALL)
    return [(unescape(role), unescape(body)) for role, body in found]


@dataclass
class Formatted:
    """A rendered conversation: token ids, their offsets in the text, and 1 for each token to learn."""

    text: str
    ids: list[int]
    offsets: list[tuple[int, int]]
    mask: list[int]

    def learned(self) -> list[str]:
        """The text under each run of the mask, escapes undone."""
        out, at = [], 0
        while at < len(self.mask):
            to = at
            while to < len(self.mask) and self.mask[to] == self.mask[at]:
                to += 1
            if self.mask[at]:
                out.append(unescape(self.text[self.offsets[at][0] : self.offsets[to - 1][1]]))
            at = to
        return out


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON text, with the template's marks as tokens of their own."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens([START, SAYS, END])
    return tokenizer


def format_turns(turns: list[tuple[str, str]], tokenizer: Tokenizer) -> Formatted:
    text, spans = render(turns)
    encoded = tokenizer.encode(text, add_special_tokens=False)
    starts, ends = [a for a, _ in encoded.offsets], [b for _, b in encoded.offsets]
    mask = [0] * len(encoded.ids)
    for (role, _), (a, b) in zip(turns, spans):
        if role == LEARNED and a < b:
            first, last = bisect_right(ends, a), bisect_left(starts, b)
            mask[first:last] = [1] * (last - first)
    return Formatted(text, encoded.ids, encoded.offsets, mask)


def _format(definition: str) -> Callable:
    schema = pa.schema(
        [("conv_id", pa.int64()), ("formatted", pa.string()), ("ids", pa.list_(pa.int32())), ("mask", pa.list_(pa.int8())), ("learned", pa.list_(pa.string()))]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    done = format_turns([(t["role"], t["text"]) for t in row["turns"]], tokenizer)
                    rows.append((row["conv_id"], done.text, done.ids, done.mask, done.learned()))
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return run


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format ``turns (conv_id, turn, role, text)``, a row per conversation.

    `tokenizer` is the path of the tokenizer's JSON file, by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names; only the Spark driver
    reads it. Returns ``conv_id``, the text (``formatted``), the token ``ids``,
    their ``mask`` (1: learn) and ``learned``, the texts under the mask. A null
    role or text is an empty one. Turns are ordered by number; equal numbers by
    role, then text. Rows without a conv_id are left out, other columns ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = "conv_id long, formatted string, ids array<int>, mask array<byte>, learned array<string>"
    return whole.mapInArrow(_format(definition), schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned texts as the output holds them: counts and digests to compare with the source."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns, learned = parse(row["formatted"]), "".join(row["learned"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), sha256(said.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), len(row["formatted"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(read, schema)
