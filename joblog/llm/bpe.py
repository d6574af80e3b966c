"""Byte-level BPE: encode texts to token ids and decode ids to texts.

Byte-pair encoding gives the one sequence of tokens in which every
neighbouring pair is *compatible*: no merge across their border would have
come before the merges that made them.  So there is no need to replay merges.
The encoder takes the longest token at each position (found for a whole word
at once by an Aho-Corasick automaton), checks it against the token before it,
and steps back to a shorter one where a pair is not compatible.  It never
tries a position again that turned out to be a dead end, which bounds the work
by the length of the word.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from joblog.llm import texts

def _splitter(engine, letters: str, numbers: str, spaces: str):
    """How byte-level tokenizers split a text before merging."""
    return engine.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


def _latin(category: str) -> str:
    """The Latin characters of a Unicode category, spelled out."""
    return "".join(re.escape(chr(c)) for c in range(0x250) if unicodedata.category(chr(c))[0] == category)


WORDS = _splitter(regex, r"\p{L}", r"\p{N}", r"\p{White_Space}")
#: The same for texts of Latin characters alone, at twice the speed.
LATIN_WORDS = _splitter(re, _latin("L"), _latin("N"), "\t-\r \x85\xa0")
BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")


def split_words(text: str) -> list[str]:
    return (WORDS if BEYOND_LATIN.search(text) else LATIN_WORDS).findall(text)


#: Words whose tokens a task remembers.  Frequent ones come early; later ones
#: are encoded each time.
REMEMBERED_WORDS = 250_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others get the
    letters from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class OffsetTable:
    """The bytes of all tokens of a ``tokenizer.json`` file, and where each token's lie."""

    def __init__(self, definition: bytes):
        self._lay_out(json.loads(definition))

    def _lay_out(self, held: dict) -> None:
        letters = byte_letters()
        tokens = {i: bytes(letters[c] for c in token) for token, i in held["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode() for t in held["added_tokens"]}
        in_order = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.sizes = np.array([len(t) for t in in_order], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.flat = np.frombuffer(b"".join(in_order), np.uint8)
        self.bytes = tokens


class Vocabulary(OffsetTable):
    """Tokens, merges and special tokens of a ``tokenizer.json`` file."""

    def __init__(self, definition: bytes):
        held = json.loads(definition)
        self._lay_out(held)
        ids = held["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.merged: dict[tuple[int, int], int] = {}
        self.born: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(held["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            whole, pair = ids[left + right], (ids[left], ids[right])
            self.merged[pair] = rank
            if whole not in self.born:
                self.born[whole], self.parts[whole] = rank, pair
        self.compatible: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        by_text = {self.bytes[i].decode("latin-1"): i for i in ids.values()}
        for text, i in by_text.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.length = self.sizes.tolist()
        self.shorter = [-1] * len(self.length)  # the next shorter token with the same start
        for text, i in by_text.items():
            cuts = (by_text.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self.shorter[i] = next((c for c in cuts if c is not None), -1)
        self.special_split = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")

    def _border(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that touched one side while ``token`` grew, and when each was merged away."""
        found, until = [], float("inf")
        while True:
            found.append((token, until))
            if token not in self.parts:
                return found
            until, token = self.born[token], self.parts[token][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens can stand side by side.

        Equal merges are done from left to right, hence the two comparisons.
        """
        for a, a_until in self._border(left, 1):
            for b, b_until in self._border(right, 0):
                rank = self.merged.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word as the splitting pattern gives it."""
        text = word.encode().decode("latin-1")
        length, shorter, compatible = self.length, self.shorter, self.compatible
        longest = [0] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - length[token]] = token  # later matches are longer
        tokens: list[int] = []
        dead = set()
        at, before, token = 0, -1, longest[0]
        while at < len(text):
            end = at + length[token]
            fits = end not in dead
            if fits and before >= 0:
                pair = before << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) > REMEMBERED_WORDS:
                        compatible.clear()
                    fits = compatible[pair] = self.fits(before, token)
            if fits:
                tokens.append(token)
                at, before, token = end, token, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(at)
                token = tokens.pop()
                at -= length[token]
                before = tokens[-1] if tokens else -1
        return tokens


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Concatenate the stretches of ``flat`` with the given starts and sizes."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(start - (ends - size), size) + np.arange(total)]


class Encoder(dict):
    """Maps a word to its number in a growing table of token sequences."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.tokens, self.starts = array("i"), array("q", [0])

    def __missing__(self, word: str) -> int:
        special = self.vocabulary.special.get(word)
        self.tokens.extend([special] if special is not None else self.vocabulary.encode_word(word))
        self.starts.append(len(self.tokens))
        at = len(self.starts) - 2
        if at < REMEMBERED_WORDS:
            self[word] = at
        return at

    def split(self, text: str) -> list[str]:
        parts, at = [], 0
        for special in self.vocabulary.special_split.finditer(text):
            parts += split_words(text[at : special.start()])
            parts.append(special[0])
            at = special.end()
        return parts + split_words(text[at:] if at else text)

    def encode(self, text: str) -> np.ndarray:
        words = np.fromiter(map(self.__getitem__, self.split(text)), np.int64)
        starts = np.frombuffer(self.starts, np.int64)
        ids = gather(np.frombuffer(self.tokens, np.int32), starts[words], starts[words + 1] - starts[words])
        del starts
        if len(self.starts) > REMEMBERED_WORDS + 1:  # forget what only this text needed
            del self.starts[REMEMBERED_WORDS + 1 :]
            del self.tokens[self.starts[-1] :]
        return ids


def _with(schema, field: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), field])


def _replace(batch: pa.RecordBatch, column: str, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != column]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), values], [*kept, name])


def encode(docs: DataFrame, tokenizer: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Replace a text column by the array of its token ids.

    ``tokenizer`` is the content of a ``tokenizer.json`` with a byte-level BPE
    model.  Strings of special tokens in a text become those tokens; none are
    added.  A null or empty text gives an empty array.  Other columns stay; one
    already named like the new column is dropped.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizer)
    docs = docs if ids_column == text_column else docs.drop(ids_column)

    def run(batches):
        encoder = Encoder(Vocabulary(held.value))  # goes with the task: later ones need the memory
        for batch in batches:
            for part in _parts(batch, text_column):
                ids = [encoder.encode(t or "") for t in part.column(text_column).to_pylist()]
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                flat = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]), pa.int32())
                yield _replace(part, text_column, ids_column, pa.ListArray.from_arrays(pa.array(offsets), flat))

    kept = [f for f in docs.schema if f.name != text_column]
    return docs.mapInArrow(run, _with(kept, f"`{ids_column}` array<int>"))


def decode(rows: DataFrame, tokenizer: bytes, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Add the text of an array of token ids, looked up in an offset table.

    Bytes that are not valid UTF-8 become U+FFFD; unknown ids give nothing.  A
    null array gives an empty text.  The ids stay.
    """
    held = rows.sparkSession.sparkContext.broadcast(tokenizer)
    rows = rows.drop(text_column)

    def run(batches):
        v = OffsetTable(held.value)
        for batch in batches:
            column = batch.column(ids_column)
            decoded = []
            for i in range(len(column)):
                ids = np.asarray(column.slice(i, 1).flatten()).astype(np.int64)
                ids = ids[(ids >= 0) & (ids < len(v.sizes))]
                decoded.append(gather(v.flat, v.ends[ids] - v.sizes[ids], v.sizes[ids]).tobytes().decode(errors="replace"))
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())], [*names, text_column])

    return rows.mapInArrow(run, _with(rows.schema, f"`{text_column}` string"))


def _parts(batch: pa.RecordBatch, column: str):
    """The batch in slices of bounded text size."""
    for row, _, offsets in texts.pieces(batch.column(column), 16 * texts.PIECE_BYTES):
        yield batch.slice(row, len(offsets) - 1)
