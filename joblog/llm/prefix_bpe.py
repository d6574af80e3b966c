"""Byte-level BPE over ranked tokens, kept as one token for each prefix.

Byte-pair encoding of a byte string ends in exactly one last token, and what
stands before that token is the encoding of the shorter prefix.  So the last
token of every prefix is all there is to store: each new byte needs only the
tokens that end there and the entries a token's length back.  Appending bytes
never changes earlier entries, and after an edit the entries are worked out
again only until they agree with the old ones.
"""

from __future__ import annotations

import base64
import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from joblog.llm import texts
from joblog.llm.bpe import Encoder, gather

#: Pairs of tokens whose compatibility a task remembers.
REMEMBERED_PAIRS = 1_000_000
#: Text bytes that a task encodes at once.
SLICE_BYTES = 16 * texts.PIECE_BYTES


def read_ranks(definition: bytes) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank on each line), by rank."""
    pairs = (line.split() for line in definition.splitlines() if line.strip())
    held = {int(rank): base64.b64decode(token) for token, rank in pairs}
    return [held.get(rank, b"") for rank in range(max(held, default=-1) + 1)]


class RankedTokens:
    """Tokens that merge in the order of their ranks."""

    special: dict[str, int] = {}
    special_split = re.compile(r"(?!)")

    def __init__(self, definition: bytes):
        self.tokens = read_ranks(definition)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens) if token}
        if any(bytes([b]) not in self.ranks for b in range(256)):
            raise ValueError("every single byte needs a token")
        self.longest = max(map(len, self.tokens))
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()

    def split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self.halves:
            whole = self.tokens[token]
            for cut in range(1, len(whole)):
                left, right = self.ranks.get(whole[:cut]), self.ranks.get(whole[cut:])
                if left is not None and right is not None and self.stay_apart(left, right, token):
                    self.halves[token] = left, right
                    break
            else:
                raise ValueError(f"token {token} is not the merge of two others")
        return self.halves[token]

    def stay_apart(self, left: int, right: int, below: float = math.inf) -> bool:
        """Whether no merge ranked under ``below`` crosses the border of two tokens.

        Both are undone step by step at the border; a merge of two such parts
        comes first if it ranks under the merges that used the parts up.  Of
        equal merges the left one comes first.
        """
        part, used = left, below
        while True:
            other, other_used = right, below
            while True:
                rank = self.ranks.get(self.tokens[part] + self.tokens[other])
                if rank is not None and rank < used and rank <= other_used:
                    return False
                if len(self.tokens[other]) == 1:
                    break
                other, other_used = self.split(other)[0], other
            if len(self.tokens[part]) == 1:
                return True
            part, used = self.split(part)[1], part

    def fits(self, left: int, right: int) -> bool:
        """Whether the second token can follow the first in an encoding."""
        pair = left, right
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[pair] = self.stay_apart(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word as the splitting pattern gives it."""
        data = word.encode()
        whole = self.ranks.get(data)
        return [whole] if whole is not None else Prefixes(self, data).ids()


class Prefixes:
    """The encoding of every prefix of a byte string, as each prefix's last token."""

    def __init__(self, vocabulary: RankedTokens, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Encode more bytes; entries of earlier prefixes stay as they are."""
        at = len(self.data)
        self.data += data
        for _ in self._extend(at):
            pass

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in the place of bytes [start, end); return how many entries were worked out.

        An entry depends on the bytes and entries at most a token's length
        back, so once that many in a row are as before, all later ones are.
        """
        old, same = self.last, 0
        moved = len(data) - (end - start)
        self.data = self.data[:start] + data + self.data[end:]
        self.last = old[:start]
        for at in self._extend(start):
            same = same + 1 if at >= start + len(data) and self.last[at] == old[at - moved] else 0
            if same == self.vocabulary.longest:
                self.last += old[at + 1 - moved :]
                return at + 1 - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """Token ids of the whole string."""
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]

    def _extend(self, start: int):
        """Add the entries from ``start`` on; yields each position once it has its entry."""
        fits, last = self.vocabulary.fits, self.last
        back = max(0, start - self.vocabulary.longest)
        for end, (token, length) in self.vocabulary.automaton.iter(self.data[back:].decode("latin-1")):
            end += back
            if end != len(last):
                continue  # before the start, or the entry is found already
            before = end - length
            if before < 0 or fits(last[before], token):
                last.append(token)
                yield end


def _slices(batches, column: str):
    """Arrow batches cut to a bounded size of text."""
    for batch in batches:
        for row, _, offsets in texts.pieces(batch.column(column), SLICE_BYTES):
            yield batch.slice(row, len(offsets) - 1)


def _put(batch: pa.RecordBatch, schema: StructType, values: pa.Array) -> pa.RecordBatch:
    """The columns of ``schema`` that the batch has, and ``values`` as its last one."""
    names = schema.fieldNames()
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names[:-1]), values], names)


def encode_texts(docs: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Replace a text column by the array of its token ids.

    ``ranks`` is the content of a rank file.  Each word of a text is encoded on
    its own, and no special tokens are made.  A null or empty text gives an
    empty array.  Other columns stay; one already named like the new column is
    dropped.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)
    docs = docs if ids_column == text_column else docs.drop(ids_column)
    schema = StructType([f for f in docs.schema if f.name != text_column]).add(ids_column, ArrayType(IntegerType()))

    def run(batches):
        encoder = Encoder(RankedTokens(held.value))
        for batch in _slices(batches, text_column):
            ids = [encoder.encode(text or "") for text in batch.column(text_column).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([*ids, np.zeros(0, np.int32)])
            yield _put(batch, schema, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32())))

    return docs.mapInArrow(run, schema)


def decode_ids(rows: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "bytes") -> DataFrame:
    """Add the bytes that an array of token ids stands for; the ids stay.

    Ids without a token and null ids give nothing; a null array gives no bytes.
    """
    held = rows.sparkSession.sparkContext.broadcast(ranks)
    rows = rows.drop(bytes_column)
    schema = StructType(list(rows.schema)).add(bytes_column, BinaryType())

    def run(batches):
        tokens = read_ranks(held.value)
        sizes = np.array([len(token) for token in tokens])
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            decoded = []
            for ids in batch.column(ids_column):
                ids = np.asarray(ids.values.drop_null() if ids.is_valid else [], np.int64)
                ids = ids[(ids >= 0) & (ids < len(tokens))]
                decoded.append(gather(flat, starts[ids], sizes[ids]).tobytes())
            yield _put(batch, schema, pa.array(decoded, pa.binary()))

    return rows.mapInArrow(run, schema)
