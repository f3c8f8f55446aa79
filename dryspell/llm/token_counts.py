"""Token counts of whole texts, by a tokenizer compiled to a finite-state transducer.

The transducer reads a text letter by letter. Each of its transitions says by how
much the letter changes the number of tokens, so a count needs no tokens. States
are made when a text first needs them.

A text can be counted in slices. What a slice does to the state is short to say,
as white space always leads back to the first state: the letters before its first
white space continue whatever came before, those after its last one are continued
by what follows, and between them lies a fixed count. These state maps compose in
any grouping; here they do in a running pass over the slices of each long text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dryspell.llm.words import text_bytes
from dryspell.plans.context import keep

SLICE = 1 << 18
"""Characters of a slice."""

STATES = 250_000
"""States that a task keeps. When there are more, it starts afresh."""

KNOWN = 300_000
"""Words whose counts a task keeps, likewise."""

END = "\n"
"""Marks the last letter of a word; the vocabulary's own letters are all printable."""

CONTRACTIONS = {"'s", "'t", "'re", "'ve", "'m", "'ll", "'d"}
"""Endings that are words of their own if their apostrophe starts a word."""

WORD = re.compile(rb"\S*")
"""Bytes up to ASCII white space. A text may be cut there, as it never changes its neighbours."""

NO_PARTS = ("", "", inf)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabularies of bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(256 + others.index(byte) if byte in others else byte) for byte in range(256)]


class State(dict):
    """For each letter, the next state and the change in the number of tokens."""

    __slots__ = ("compile", "mode", "places")

    def __init__(self, compile: Callable, mode: str, places: tuple):
        self.compile, self.mode, self.places = compile, mode, places

    def __missing__(self, letter: str) -> tuple[State, int]:
        found = self[letter] = self.compile(self, letter)
        return found


class Counts(dict):
    """Token counts of the words that a task has met, as long as they are short and not too many."""

    def __init__(self, count: Callable[[bytes], int]):
        self.count = count

    def __missing__(self, word: bytes) -> int:
        found = self.count(word)
        if len(word) <= 64:
            if len(self) >= KNOWN:
                self.clear()
            self[word] = found
        return found


class Transducer:
    """Counts the tokens of texts under a lower-casing BPE vocabulary with word ends.

    A state holds where in the present word a later token could still begin. For
    each such place it keeps the letters since then, the token that ends there and
    the number of tokens so far, less those of the whole. A new letter may complete
    a token from one of these places. It does in the one place whose last token
    stays as it is beside the new one: a sequence is what merging yields exactly if
    each pair of neighbours is.
    """

    def __init__(self, tokenizer: str):
        library, model = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(token["content"]) for token in model["added_tokens"]) or r"(?!)")
        merges = [[part.replace("</w>", END) for part in merge] for merge in model["model"]["merges"]]
        self.ranks = {tuple(merge): rank for rank, merge in enumerate(merges)}
        self.parts = {a + b: (a, b, rank) for (a, b), rank in self.ranks.items()}
        self.letters = _byte_letters()
        self.tokens = {a + b for a, b in merges} | set(self.letters) | {letter + END for letter in self.letters}
        self.prefixes = {start: start for token in self.tokens for start in (token[:n] for n in range(1, len(token)))}
        self.edges: dict[str, tuple] = {}
        self.kinds: dict[str, str] = {}
        self.counts = Counts(self._run)
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self._state("start", ())

    def _state(self, mode: str, places: tuple) -> State:
        key = (mode, places)
        found = self.states.get(key)
        if found is None:
            if len(self.states) >= STATES:
                self._forget()
            found = self.states[key] = State(self._step, mode, places)
        return found

    # merging ----------------------------------------------------------------

    def _edges(self, token: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The first and the last parts that a token goes through, and the rank at which each is merged away."""
        if token not in self.edges:
            found = []
            for side in (0, 1):
                part, gone, parts = token, inf, []
                while part:
                    parts.append((part, gone))
                    *halves, gone = self.parts.get(part, NO_PARTS)
                    part = halves[side]
                found.append(parts)
            self.edges[token] = tuple(found)
        return self.edges[token]

    def _stay(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens are what merging their letters yields.

        Merges happen in order of rank, of equal ones the leftmost first. So the
        tokens stay unless some last part of the left one and first part of the
        right one merge before either has gone into a larger part.
        """
        if not left:
            return True
        firsts = self._edges(right)[0]
        for last, last_gone in self._edges(left)[1]:
            for first, first_gone in firsts:
                rank = self.ranks.get((last, first))
                if rank is not None and rank < last_gone and rank <= first_gone:
                    return False
        return True

    def _read(self, places: tuple, letter: str) -> tuple[tuple, int]:
        """Places after one more letter, and the change in the number of tokens."""
        grown, token = [], ""
        for run, last, count in places or (("", "", 0),):
            run += letter
            if not token and run in self.tokens and self._stay(last, run):
                token, total = run, count + 1
            if run in self.prefixes:
                grown.append((self.prefixes[run], last, count))
        return (*[(run, last, count - total) for run, last, count in grown], ("", token, 0)), total

    def _finish(self, places: tuple) -> int:
        """The change if the word ends here."""
        return next(count + 1 for run, last, count in places if run + END in self.tokens and self._stay(last, run + END))

    # words ------------------------------------------------------------------

    def kind(self, letter: str) -> str:
        """How the tokenizer splits at a character: letter, number, mark or space."""
        if letter not in self.kinds:
            if len(self.split(f"a{letter}a")) == 1:
                self.kinds[letter] = "letter"
            else:
                self.kinds[letter] = {1: "mark", 2: "space", 3: "number"}[len(self.split(f"!{letter}!"))]
        return self.kinds[letter]

    def _grow(self, mode: str, places: tuple, letter: str) -> tuple[State, int]:
        change = 0
        for byte in letter.encode():
            places, more = self._read(places, self.letters[byte])
            change += more
        return self._state(mode, places), change

    def _word(self, word: str) -> int:
        """Number of tokens of a short word."""
        places, total = (), 0
        for letter in word:
            places, change = self._read(places, letter)
            total += change
        return total + self._finish(places)

    def _step(self, state: State, letter: str) -> tuple[State, int]:
        mode, places, kind = state.mode, state.places, self.kind(letter)
        if mode == kind:
            return self._grow(mode, places, letter)
        if mode == "start":
            if kind == "space":
                return self.start, 0
            if kind == "number":
                return self.start, self._word("".join(self.letters[byte] for byte in letter.encode()))
            return self._grow("'" if letter == "'" else kind, (), letter)
        if mode.startswith("'"):
            # An apostrophe began this word. It has no token to show for itself yet.
            if mode + letter in CONTRACTIONS:
                return self.start, self._word(mode + letter) - 1
            if any(ending.startswith(mode + letter) for ending in CONTRACTIONS):
                return self._state(mode + letter, places), 0
            if mode == "'" and kind == "mark":
                return self._grow(kind, places, letter)
            if mode != "'":
                # Not a contraction after all: the apostrophe's word ends, and its letter starts the next.
                word, first = self._grow("letter", (), mode[1:])
                after, change = self._step(word, letter)
                return after, self._word("'") - 1 + first + change
        after, change = self._step(self.start, letter)
        return after, change + self._finish(places)

    # texts ------------------------------------------------------------------

    def _run(self, word: bytes) -> int:
        """Number of tokens of a run of letters without ASCII white space, each special string being one."""
        parts = self.special.split(word.decode())
        total = len(parts) - 1
        for part in parts:
            state = self.start
            for letter in (part.lower() if part.isascii() else self.normalize(part)) + " ":
                state, change = state[letter]
                total += change
        return total

    def count(self, data: bytes) -> int:
        """Number of tokens of a text in UTF-8."""
        return sum(map(self.counts.__getitem__, data.split()))

    def state_map(self, data: bytes) -> tuple[bytes, int | None, bytes]:
        """What a slice does: its open start, the count between, and its open end.

        A slice without white space is all start, and its count is None.
        """
        head = WORD.match(data)[0]
        if len(head) == len(data):
            return data, None, b""
        tail = WORD.match(data[::-1])[0][::-1]
        return head, self.count(data[len(head) : len(data) - len(tail)]), tail


@lru_cache(maxsize=1)
def compiled(tokenizer: str) -> Transducer:
    """The transducer of a tokenizer's JSON. A Python worker keeps it for its next tasks."""
    return Transducer(tokenizer)


def _over_texts(tokenizer: str, names: list[str], kinds: list[pa.DataType], measure: Callable) -> Callable:
    """Passes on a batch's first column and adds what `measure` says of the text in its second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(tokenizer)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = [measure(transducer, data[a:b].tobytes()) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    return run


def _count_slices(rows: DataFrame, tokenizer: str, slice_chars: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of long texts, whose slices are dealt out to all tasks."""
    size = F.lit(slice_chars)
    cut = F.transform(F.sequence(F.lit(0), F.expr(f"cast((length(text) - 1) div {slice_chars} as int)")), lambda i: F.substring("text", i * size + 1, size))
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("n"))
    slices = rows.select(row.alias("row"), "text").select("row", F.posexplode(cut).alias("slice", "text"))
    slices = slices.select(F.struct("row", "slice").alias("at"), "text").repartition("at")
    measure = _over_texts(
        tokenizer, ["at", "n_bytes", "head", "n_tokens", "tail"], [pa.int64(), pa.binary(), pa.int64(), pa.binary()],
        lambda transducer, data: (len(data), *transducer.state_map(data)),
    )
    at = slices.schema["at"].dataType.simpleString()
    maps = keep(slices.mapInArrow(measure, f"at {at}, n_bytes long, head binary, n_tokens long, tail binary").select("at.*", "n_bytes", "head", "n_tokens", "tail"))

    # The running number of slices with white space tells which open ends meet in one word.
    before = Window.partitionBy("row").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    closed = F.col("n_tokens").isNotNull()
    joint = F.coalesce(F.sum(closed.cast("int")).over(before), F.lit(0))
    ends = maps.withColumn("joint", joint).select("row", "slice", F.explode(F.array(
        F.struct(F.col("joint").alias("joint"), F.lit(0).alias("side"), F.col("head").alias("part")),
        F.struct((F.col("joint") + 1).alias("joint"), F.lit(1).alias("side"), F.col("tail").alias("part")),
    )).alias("end")).where("length(end.part) > 0")
    parts = F.array_sort(F.collect_list(F.struct("slice", "end.side", F.col("end.part").cast("string").alias("part"))))
    words = ends.groupBy("row", "end.joint").agg(F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("text")).select("row", "text")
    measure = _over_texts(tokenizer, ["row", "n_tokens"], [pa.int64()], lambda transducer, data: (transducer.count(data),))
    joined = words.mapInArrow(measure, f"row {words.schema['row'].dataType.simpleString()}, n_tokens long")
    both = maps.select("row", "n_bytes", "n_tokens").unionByName(joined.withColumn("n_bytes", F.lit(0).cast("long")))
    return both.groupBy("row").agg(F.sum("n_bytes").alias("n_bytes"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens")).select("row.doc_id", "n_bytes", "n_tokens")


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, slice_chars: int = SLICE) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every whole text.

    `tokenizer` is the path of a vocabulary with word ends, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; only the Spark
    driver reads it. A null text counts as an empty one: no bytes, no tokens.
    Repeated rows and null ids stay as they are; other columns are ignored.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    measure = _over_texts(
        vocabulary, ["doc_id", "n_bytes", "n_tokens"], [pa.int64(), pa.int64()],
        lambda transducer, data: (len(data), transducer.count(data)),
    )
    # An ordinary text is counted where it is read; only longer ones move, slice by slice.
    counted = rows.where(F.length("text") <= slice_chars).mapInArrow(measure, "doc_id long, n_bytes long, n_tokens long")
    found = counted.unionByName(_count_slices(rows.where(F.length("text") > slice_chars), vocabulary, slice_chars))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
