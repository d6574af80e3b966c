"""Find benchmark items in training text.

The test items form an inverted index scored by BM25.  Documents are cut into
overlapping passages, and every passage is a query.  Block-max WAND keeps this
cheap: a passage is scored only where the greatest scores that its words could
bring in a block of items reach the threshold.  Most passages fall out at
once by a coarse table of such scores.
An item found is then verified: enough of the word sequences of both its
question and its answer must stand in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.llm import texts
from joblog.llm.staging import Staging

#: Letters, digits and all non-ASCII characters make up words.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
K1, B = 1.2, 0.75
#: Items in one broadcast index; larger benchmarks are searched in turns.
ITEMS_AT_ONCE = 20_000
BLOCK_ITEMS = 16
COARSE_BLOCKS = 16
#: Words in a larger share of items count as common.
COMMON_SHARE = 0.05
#: Share of an item's own score that a passage must reach.
THRESHOLD = 0.5
#: Share of three-word sequences of the question and of the answer.
OVERLAP = 0.6
SHORTEST_PASSAGE = 128


def word_values(text: str) -> np.ndarray:
    """Fingerprints of a text's words."""
    data = np.frombuffer(text.encode(), np.uint8)
    start, end, _ = texts.words(data, np.array([0, len(data)]), GAPS)
    return texts.word_prints(data, start, end)


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence or line is the answer; of a single one, the second half."""
    parts = re.split(r"(?<=[.!?\n])\s+", text.strip())
    if len(parts) == 1:
        parts = text.split()
        return " ".join(parts[: len(parts) // 2]), " ".join(parts[len(parts) // 2 :])
    return " ".join(parts[:-1]), parts[-1]


def sequences(text: str) -> tuple[int, np.ndarray]:
    """The distinct sequences of three words of a text, or of all it has if fewer."""
    values = word_values(text)
    length = max(1, min(3, len(values)))
    return length, np.unique(texts.Prints(values).windows(length))


@dataclass
class Known:
    """What BM25 needs to know of a whole benchmark: words in all and in the longest item, items per word."""

    items: int
    words: int
    longest: int
    spread: dict[int, int]


@dataclass
class Index:
    """BM25 impacts of items, as shares of each item's own score."""

    ids: list[int]
    parts: list[tuple[tuple[int, np.ndarray], ...]]
    terms: np.ndarray = field(init=False)
    postings: list[list[tuple[int, float]]] = field(init=False)
    bounds: np.ndarray = field(init=False)
    starts: np.ndarray = field(init=False)
    listed: np.ndarray = field(init=False)
    impacts: np.ndarray = field(init=False)
    always: np.ndarray = field(init=False)
    each: np.ndarray = field(init=False)
    passage: int = field(init=False)

    @classmethod
    def build(cls, items: list[tuple[int, str]], known: Known | None = None) -> Index:
        """Index some items; ``known`` tells of the whole benchmark if these are a part of it."""
        items = [(i, t) for i, t in items if len(word_values(t or ""))]
        made = cls([i for i, _ in items], [tuple(sequences(p) for p in question_and_answer(t)) for _, t in items])
        counts = [Counter(word_values(t).tolist()) for _, t in items]
        sizes = [sum(c.values()) for c in counts]
        known = known or Known(len(items), sum(sizes), max(sizes, default=0), Counter(w for c in counts for w in c))
        spread, mean = known.spread, known.words / max(1, known.items)
        postings = defaultdict(list)
        for n, (count, size) in enumerate(zip(counts, sizes)):
            score = {
                w: math.log(1 + (known.items - spread[w] + 0.5) / (spread[w] + 0.5)) * c * (K1 + 1) / (c + K1 * (1 - B + B * size / mean))
                for w, c in count.items()
            }
            whole = sum(score.values())
            for w, s in score.items():
                postings[w].append((n, s / whole))
        made.terms = np.array(sorted(postings), np.uint64)
        made.postings = [postings[w] for w in made.terms.tolist()]
        made.bounds = np.zeros((len(made.terms), -(-len(items) // BLOCK_ITEMS)), np.float32)
        for t, row in enumerate(made.postings):
            for n, s in row:
                made.bounds[t, n // BLOCK_ITEMS] = max(made.bounds[t, n // BLOCK_ITEMS], s)
        made.starts = np.cumsum([0, *map(len, made.postings)])
        made.listed = np.array([n for row in made.postings for n, _ in row], np.int64)
        made.impacts = np.array([s for row in made.postings for _, s in row], np.float64)
        # A coarse table bounds all passages at once: the most that common words
        # can give any one item of a block, plus all others as they occur.
        common = np.array([len(row) > COMMON_SHARE * len(items) for row in made.postings], bool)
        cuts = np.arange(0, made.bounds.shape[1], max(1, -(-made.bounds.shape[1] // COARSE_BLOCKS)))
        coarse = np.maximum.reduceat(made.bounds, cuts, axis=1) if len(cuts) else made.bounds
        given = np.zeros(made.bounds.shape[1] * BLOCK_ITEMS)
        for row, is_common in zip(made.postings, common):
            for n, s in row if is_common else ():
                given[n] += s
        made.always = np.maximum.reduceat(given, cuts * BLOCK_ITEMS) if len(cuts) else given
        made.each = np.vstack([np.where(common[:, None], 0, coarse), np.zeros((1, coarse.shape[1]), np.float32)])
        made.passage = max(SHORTEST_PASSAGE, 2 * known.longest)
        return made

    def search(self, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
        """Items whose score for a passage with these distinct terms reaches the threshold."""
        reach = self.bounds[terms].sum(axis=0) >= threshold * 0.999
        if not reach.any():
            return []
        start, size = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(size)
        at = np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
        at = at[reach[self.listed[at] // BLOCK_ITEMS]]
        score = np.bincount(self.listed[at], self.impacts[at])
        return [(n, float(score[n])) for n in np.flatnonzero(score >= threshold).tolist()]


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = THRESHOLD,
    overlap: float = OVERLAP,
    id_column: str = "doc_id",
    text_column: str = "text",
    items_at_once: int = ITEMS_AT_ONCE,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    ``items`` has ``item_id`` and ``text``.  Returns the document's id, ``item_id``,
    ``score`` (the best passage's BM25 score as a share of the item's own),
    ``question_overlap`` and ``answer_overlap``.  Documents without any item have no
    row; null or empty texts have none and match none.  Case does not matter.
    Larger benchmarks are searched ``items_at_once`` at a time, with the same scores.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr(f"`{id_column}` as id", f"lower(`{text_column}`) as text")
    items = items.selectExpr("item_id", "lower(text) as text").filter("text is not null")
    turns = max(1, -(-items.count() // items_at_once))
    items = items.withColumn("turn", F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)))
    sizes, words = _benchmark_words(items)
    schema = f"id {docs.schema['id'].dataType.simpleString()}, item_id long, score double, question_overlap double, answer_overlap double"
    found = None
    for turn in range(turns):
        part = items.filter(F.col("turn") == turn).select("item_id", "text").collect()
        spread = words.filter(F.array_contains("turns", F.lit(turn).cast("long"))).select("word", "n").collect()
        known = Known(*sizes, {r.word % 2**64: r.n for r in spread})
        index = spark.sparkContext.broadcast(Index.build([tuple(r) for r in part], known))
        hits = docs.mapInArrow(_searcher(index, threshold, overlap), schema)
        found = hits if found is None else found.union(hits)
    return found.withColumnRenamed("id", id_column)


def _benchmark_words(items: DataFrame) -> tuple[tuple[int, int, int], DataFrame]:
    """Items with words, their words in all and in the longest; and for each ``word`` its items and their turns."""

    def run(batches):
        for batch in batches:
            values = [word_values(t) for t in batch.column("text").to_pylist()]
            distinct = [np.unique(v).view(np.int64) for v in values]
            columns = [batch.column("turn"), pa.array([len(v) for v in values], pa.int64()), pa.array(distinct, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["turn", "size", "words"])

    staging = Staging(items.sparkSession, "benchmark-words")
    each = staging.table(items.mapInArrow(run, "turn long, size long, words array<long>"), "items").filter("size > 0")
    sizes = each.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    words = each.select("turn", F.explode("words").alias("word")).groupBy("word")
    return tuple(sizes), staging.table(words.agg(F.count("*").alias("n"), F.collect_set("turn").alias("turns")), "words")


def _searcher(held, threshold: float, overlap: float):
    def run(batches):
        index = held.value
        step = index.passage // 2
        for batch in batches:
            rows, values = [], []
            for at, data, offsets in texts.pieces(batch.column("text")):
                start, end, first = texts.words(data, offsets, GAPS)
                words = texts.word_prints(data, start, end)
                if not len(words) or not len(index.terms):
                    continue
                term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
                known = index.terms[term] == words
                worth = np.zeros((len(words) + 1, index.each.shape[1]))
                np.cumsum(index.each[np.where(known, term, -1)], axis=0, out=worth[1:])
                size = np.diff(first)
                n = np.where(size > 0, np.maximum(1, -(-(size - step) // step)), 0)
                doc = np.repeat(np.arange(len(size)), n)
                begin = first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * step
                stop = np.minimum(begin + index.passage, first[doc + 1])
                most = (index.always + worth[stop] - worth[begin]).max(axis=1)
                for k in np.flatnonzero(most >= threshold * 0.999).tolist():
                    i, a, b = int(doc[k]), begin[k], stop[k]
                    hits = index.search(np.unique(term[a:b][known[a:b]]), threshold)
                    if not hits:
                        continue
                    there = texts.Prints(words[a:b])
                    for n, score in hits:
                        shares = [float(np.isin(x, there.windows(n_words)).mean()) if len(x) else 1.0 for n_words, x in index.parts[n]]
                        if min(shares) >= overlap:
                            rows.append(at + i)
                            values.append((index.ids[n], score, *shares))
            best = {}
            for row, value in zip(rows, values):
                key = row, value[0]
                best[key] = max(best.get(key, value), value)
            keys = list(best)
            columns = [batch.column("id").take(pa.array([k[0] for k in keys], pa.int64()))]
            kinds = [pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            columns += [pa.array([best[k][c] for k in keys], kind) for c, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run

