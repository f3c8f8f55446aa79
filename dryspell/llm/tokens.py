"""Encoding of whole texts with a byte-level BPE vocabulary, reusing chunks that texts share.

A rolling hash over the bytes cuts a text into chunks of about a kilobyte, at
places that depend on the nearby bytes only. Texts that share a passage thus
share its chunks, wherever the passage stands, and a task encodes each distinct
chunk once. Tokens near a cut depend on both sides. A join is therefore encoded
anew from the last place in the left chunk to the first in the right one at
which every encoding of the text must start a token: a space between two
printable ASCII characters. If a chunk has no such place, the join runs on
through the next one. From there on, both encodings agree exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryspell.llm.words import mix, text_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary's texts are split before bytes are merged."""

END_OF_TEXT = "<|endoftext|>"

CHUNK = 1024
"""Bytes between two cuts, on average."""

CACHED = 24 << 20
"""Bytes that a task's encoded chunks may take. When they take more, it starts afresh."""

ENTRY = 256
"""Bytes that a kept chunk takes besides its text and ids, about."""

SLICE = 1 << 20


def load_vocabulary(folder: str) -> dict[bytes, int]:
    """Token ranks of ``byte_bpe_50k.tiktoken`` in `folder`."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cuts(data: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Places where the hash of the eight bytes before them falls below a bound."""
    if len(data) < 9:
        return np.zeros(0, np.int64)
    window = np.lib.stride_tricks.as_strided(data, (len(data) - 8, 8), (1, 1)).copy().view(np.uint64).ravel()
    return np.flatnonzero(mix(window) < np.uint64(2**64 // chunk)) + 8


def starts(data: np.ndarray) -> np.ndarray:
    """Places where a token starts in any encoding: a space between printable ASCII characters."""
    printable = (data > 0x20) & (data < 0x7F)
    return np.flatnonzero((data[1:-1] == 0x20) & printable[:-2] & printable[2:]) + 1


def spans(data: np.ndarray, chunk: int = CHUNK) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the pieces to encode, and whether each piece lies within one chunk.

    The pieces cover the text. Inside a chunk they depend on the chunk alone.
    """
    where, safe = cuts(data, chunk), starts(data) if len(data) > 2 else np.zeros(0, np.int64)
    if not len(where) or not len(safe):
        return np.array([0, len(data)]), np.array([False])
    # The window that decides on a cut belongs to the left chunk.
    after = np.searchsorted(safe, where)
    left, right = safe[np.maximum(after - 1, 0)] * (after > 0), np.append(safe, len(data))[after]
    edges = np.unique(np.concatenate([[0], left, right, [len(data)]]))
    joins = np.zeros(len(edges), np.int64)
    np.add.at(joins, np.searchsorted(edges, left), 1)
    np.add.at(joins, np.searchsorted(edges, right), -1)
    return edges, np.cumsum(joins)[:-1] == 0


class Encoder:
    """Encodes texts, keeping the tokens of chunks it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bpe = encoding(ranks)
        self.known: dict[bytes, array] = {}
        self.held = 0

    def encode(self, data: bytes) -> list[int]:
        """Token ids of a text in UTF-8."""
        edges, shared = spans(np.frombuffer(data, np.uint8))
        ids: list[int] = []
        for a, b, own in zip(edges.tolist(), edges[1:].tolist(), shared.tolist()):
            piece = data[a:b]
            if not own:
                ids += self.bpe.encode(piece.decode(), allowed_special="all")
                continue
            found = self.known.get(piece)
            if found is None:
                found = array("i", self.bpe.encode(piece.decode(), allowed_special="all"))
                if self.held > CACHED:
                    self.known, self.held = {}, 0
                self.known[piece] = found
                self.held += len(piece) + found.itemsize * len(found) + ENTRY
            ids += found
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.bpe.decode(ids)


def _encode(ranks: dict[bytes, int], with_ids: bool) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, text = Encoder(ranks), [str(i) for i in range(len(ranks) + 1)]
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
                rows = []
                for a, b in zip(offsets[at:to].tolist(), offsets[at + 1 : to + 1].tolist()):
                    ids = encoder.encode(data[a:b].tobytes())
                    digest = hashlib.sha256(",".join(map(text.__getitem__, ids)).encode()).hexdigest()
                    row = (len(ids), digest, hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
                    rows.append((*row, ids) if with_ids else row)
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
                yield pa.RecordBatch.from_arrays([batch.column(0)[at:to], *columns], names=names[: len(columns) + 1])
                at = to

    return encode


def encode_documents(docs: DataFrame, vocabulary: str | None = None, with_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again.

    `vocabulary` is the folder with the vocabulary, by default that in the
    environment variable TOKENIZER_DIR; only the Spark driver reads it. Returns a
    row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas), ``decoded_sha256`` (of the decoded text in UTF-8) and,
    if asked for, the ``ids``. A null text is encoded as an empty one: no tokens.
    Repeated rows and null ids stay as they are; other columns are ignored.
    """
    ranks = load_vocabulary(vocabulary or os.environ["TOKENIZER_DIR"])
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_encode(ranks, with_ids), schema)
