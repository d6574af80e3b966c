"""Find long repeated stretches of text across a whole corpus, exactly.

Two windows of the same length are equal only if they hold the same *anchor*:
the stretch, shorter than the window, whose fingerprint is the least in it.
Neighbouring windows mostly share their anchor, so a text falls into *blocks*
(the windows around one anchor), a few for each window length.  This sampling
depends on the text alone: equal windows are sampled at the same offset
wherever they stand.  That gives what a difference cover gives for positions,
with far fewer samples.

1. Count anchors.  Only blocks whose anchor occurs again can hold a repeat.
2. Compare whole blocks.  Equal blocks settle all their windows at once.
3. At the edges of repeats, blocks share an anchor and differ.  Their windows
   are compared one by one, one copy of each distinct block being enough.

Hot anchors (a line that a third of all texts contain) never meet in one
task: every step is a count or minimum that Spark combines before it
shuffles, or an inner join that it can split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.llm import texts
from joblog.llm.filters import key_filter, passes
from joblog.llm.staging import Staging

#: Stands for a missing id, so that such rows come after all others.
NO_ID = (1 << 63) - 1


@dataclass(frozen=True)
class Cutting:
    """How texts are cut: symbols, and lengths in symbols.

    ``symbols`` takes the bytes and row offsets of a piece and gives a 64-bit
    value for each symbol and each row's first symbol.  ``window`` exceeds
    ``anchor`` by less than 4096.
    """

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    window: int
    anchor: int


def byte_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return texts.mix(np.arange(1, 257, dtype=np.uint64))[data], offsets


def word_symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, first = texts.words(data, offsets)
    return texts.word_prints(data, start, end), first


#: Low bits of an anchor's rank that hold its position, to tell equal anchors apart.
PLACE_BITS = 12


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least value among each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[step:], values[:-step])
        have += step
    return values


def blocks(symbols: np.ndarray, first: np.ndarray, cut: Cutting):
    """Blocks of a piece: row, first and last window, anchor and content."""
    none = np.zeros(0, np.int64)
    if len(symbols) < cut.window:
        return none, none, none, none, none, None
    prints = texts.Prints(symbols)
    order = prints.windows(cut.anchor) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)
    order |= np.arange(len(order), dtype=np.uint64) & np.uint64((1 << PLACE_BITS) - 1)
    at = least_in_window(order, cut.window - cut.anchor + 1)
    held = np.maximum(0, np.diff(first) - cut.window + 1)
    edges = np.zeros(len(at) + 2, np.int64)
    full = held > 0
    edges[1 + first[:-1][full]] += 1
    edges[1 + (first[:-1] + held)[full]] -= 1
    valid = np.cumsum(edges)[:-1] > 0  # one place later than the window
    same = valid[1:-1] & valid[2:] & (at[1:] == at[:-1])
    start = np.flatnonzero(valid[1:] & ~np.concatenate(([False], same)))
    last = np.flatnonzero(valid[1:] & ~np.concatenate((same, [False])))
    row = np.searchsorted(first, start, "right") - 1
    key = (at[start] >> np.uint64(PLACE_BITS)).view(np.int64)
    content = prints.of(start, last + cut.window).view(np.int64)
    return row, start, last, key, content, prints


def _cut(batches: Iterator[pa.RecordBatch], cut: Cutting, only=None) -> Iterator[tuple]:
    """Blocks of each piece as columns, of those ``only`` lets through.

    ``site`` stands for a block's content in one text.
    """
    for batch in batches:
        ids, marks = (np.asarray(batch.column(c)) for c in ("doc", "print"))
        for at, data, offsets in texts.pieces(batch.column("text")):
            symbols, first = cut.symbols(data, offsets)
            row, start, last, key, content, prints = blocks(symbols, first, cut)
            if not len(row):
                continue
            mark, rel = marks[at + row], start - first[row]
            site = texts.mix(mark.view(np.uint64) ^ texts.mix(content.view(np.uint64))).view(np.int64)
            keep = slice(None) if only is None else only(key, site)
            columns = {"key": key, "content": content, "doc": ids[at + row], "print": mark, "site": site, "start": rel, "last": last - first[row], "at": start}
            yield {name: x[keep] for name, x in columns.items()}, prints


def _rows(columns: dict[str, np.ndarray], *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], list(names))


def _schema(*names: str) -> str:
    return ", ".join(f"{n} long" for n in names)


def repeated_spans(docs: DataFrame, cut: Cutting, earlier_only: bool, job: str) -> DataFrame:
    """Windows that occur elsewhere, as spans of symbols for each text.

    ``docs`` is the result of :func:`keyed`.  With ``earlier_only`` a window
    counts only if a smaller ``doc`` also has it; otherwise any other place
    counts, the same text included.  Returns ``print`` and ``spans``, an array
    of [start, end) pairs that may overlap, for texts that have any.
    """
    staging = Staging(docs.sparkSession, job)
    docs = docs.select("doc", "print", "text")
    who = ["doc"] if earlier_only else []

    def anchors(batches):
        for found, _ in _cut(batches, cut):
            yield _rows(found, "key", *who)

    seen = docs.mapInArrow(anchors, _schema("key", *who)).groupBy("key")
    if earlier_only:
        shared = seen.agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most")
    else:
        shared = seen.agg(F.count("*").alias("n")).filter("n > 1")
    again = key_filter(shared, "key")

    kept = ("key", "content", "site", *who, "print", "start", "last")

    def candidates(batches):
        for found, _ in _cut(batches, cut, lambda key, site: passes(again.value, key)):
            yield _rows(found, *kept)

    found = staging.table(docs.mapInArrow(candidates, _schema(*kept)), "blocks")
    # Counts are written before they are joined: Spark can then split a hot key.
    place = F.struct(*who, "site")
    kinds = staging.table(
        found.groupBy("key", "content").agg(
            F.min(place).alias("head"), F.max(place)["site"].alias("other"), F.count("*").alias("n")
        ),
        "kinds",
    )
    settled = F.col("head.doc") < F.col("doc") if earlier_only else F.col("n") > 1
    whole = staging.table(
        found.drop("site")
        .join(kinds.filter("n > 1").drop("other", "site"), ["key", "content"])
        .filter(settled)
        .select("print", "start", (F.col("last") + cut.window).alias("end")),
        "whole",
    )

    # Blocks that share an anchor but differ.  Of equal ones, the first text's
    # (and where places are counted, one other's) stand for all.
    differing = key_filter(kinds.groupBy("key").agg(F.count("*").alias("kinds")).filter("kinds > 1"), "key")
    stand = F.array("head.site") if earlier_only else F.array("head.site", "other")
    edges = key_filter(kinds.select(F.explode(stand).alias("site")), "site")
    # Only windows that whole blocks have not settled need an answer.
    lone = edges if earlier_only else key_filter(kinds.filter("n = 1").select("head.site"), "site")
    staging.drop("blocks", "kinds")

    def windows(batches):
        for found, prints in _cut(batches, cut, lambda key, site: passes(differing.value, key) & passes(edges.value, site)):
            n = found["last"] - found["start"] + 1
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(found["at"], n) + step
            spread = {c: np.repeat(found[c], n) for c in (*who, "print")}
            spread["ask"] = np.repeat(passes(lone.value, found["site"]), n)
            spread |= {"value": prints.of(at, at + cut.window).view(np.int64), "start": np.repeat(found["start"], n) + step}
            yield _rows(spread, "value", *who, "print", "start", "ask")

    single = docs.mapInArrow(windows, _schema("value", *who, "print", "start") + ", ask boolean")
    single = staging.table(single, "windows")
    asked = single.filter("ask").drop("ask")
    if earlier_only:
        repeated = single.groupBy("value").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).filter("least < most")
        repeated = staging.table(repeated.drop("most"), "repeated")
        hits = asked.join(repeated, "value").filter("least < doc")
    else:
        repeated = single.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
        hits = asked.join(staging.table(repeated.drop("n"), "repeated"), "value")
    edge = staging.table(hits.select("print", "start", (F.col("start") + cut.window).alias("end")), "edge")
    staging.drop("windows", "repeated")
    spans = whole.union(edge).groupBy("print").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = staging.table(spans, "spans")
    staging.drop("whole", "edge")
    return spans


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The id (never null), the text, and a hash of both that names the row."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    doc = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    return docs.select(doc.alias("doc"), F.xxhash64(doc, text).alias("print"), text.alias("text"))


def cut_out(docs: DataFrame, spans: DataFrame, cutter: Callable, schema: str) -> DataFrame:
    """Give each text its spans and let ``cutter`` make the output rows."""
    return docs.join(spans, "print", "left").select("doc", "text", "spans").mapInArrow(cutter, schema)


def covered(column: pa.Array, row: int, n: int) -> np.ndarray:
    """Which of a text's ``n`` symbols its spans cover."""
    change = np.zeros(n + 1, np.int64)
    if column.is_valid().to_numpy(zero_copy_only=False)[row]:
        pairs = column.slice(row, 1).flatten()
        start, end = (np.asarray(pairs.field(i)) for i in (0, 1))
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change)[:n] > 0
