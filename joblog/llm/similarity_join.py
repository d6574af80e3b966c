"""Link documents whose word shingles overlap by a given share.

Documents with the same set of shingles form a class, and one stands for all.
A class is sent only where it can meet a similar one: to the blocks of some of
its shingles with the least fingerprints, as similar sets have most of those in
common.  In a block the sets stand in a signature tree.  Each node holds the
union of its sets' token bitmaps and their range of sizes; a pair of nodes is
followed only if the most that any two of their sets could share is enough.
What is left is compared in full.  Sets already linked through others are not
compared again, so a group of copies costs few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.llm import texts
from joblog.llm.components import connected_components
from joblog.llm.filters import key_filter, passes
from joblog.llm.repeats import NO_ID
from joblog.llm.staging import Staging

WORDS = 5
PERCENT = 75
#: Least fingerprints looked at for each set, and blocks that a set goes to.
#: Two sets of at least the wanted similarity miss each other in all blocks
#: with a probability below 0.25 ** 14.  Small sets use all they need.
SKETCH, BLOCKS = 24, 14
#: Fingerprints of a larger set's sketch that must occur in other sets too.  A
#: larger partner of a small set may show few of those in common.
LEAST_SHARED = 4
#: Sets compared in one go; the blocks of more frequent shingles are split.
BLOCK_SETS = 4_000
#: Sets passed on at a time.
SENT_BYTES = 1 << 21
BITS = 2048
LEAF = 32


def shingle_sets(column: pa.Array, n_words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted fingerprints of each text's distinct shingles.

    A-Z count as a-z.  A text of fewer words has one shingle of all of them.
    """
    for _, data, offsets in texts.pieces(column):
        data = texts.lower_ascii(data)
        start, end, first = texts.words(data, offsets)
        prints = texts.Prints(texts.word_prints(data, start, end))
        windows = prints.windows(n_words)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n_words:
                yield np.unique(windows[a : b - n_words + 1])
            else:
                yield prints.of(np.array([a]), np.array([b]))[: b - a]


def _needed(size: int) -> int:
    """What a set of this size must share at least with any that it links to."""
    return -(-PERCENT * size // 100)


class Links:
    """Groups of sets linked so far in one task."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        above = self.above
        while (up := above.setdefault(x, x)) != x:
            above[x] = above[up]
            x = up
        return x

    def join(self, a: int, b: int) -> None:
        a, b = sorted((self.root(a), self.root(b)))
        self.above[b] = a


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < PERCENT * len(b):
        return False
    common = int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


class Tree:
    """Token bitmaps and sizes of sets, summed up level by level."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS // 64), np.uint64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        bit = np.concatenate(sets).astype(np.uint64) % np.uint64(BITS)
        np.bitwise_or.at(bits, (owner, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
        hidden = self.sizes - np.bitwise_count(bits).sum(axis=1).astype(np.int64)  # tokens that share a bit with another
        self.levels = [(bits, self.sizes, self.sizes, hidden)]
        fan = LEAF
        while len(bits) > 1:
            cuts = np.arange(0, len(bits), fan)
            last = self.levels[-1]
            bits = np.bitwise_or.reduceat(bits, cuts)
            self.levels.append(
                (bits, np.minimum.reduceat(last[1], cuts), np.maximum.reduceat(last[2], cuts), np.maximum.reduceat(last[3], cuts))
            )
            fan = 4

    def may_link(self, level: int, a: slice, b: slice) -> np.ndarray:
        """Which nodes of two stretches can hold sets similar enough."""
        bits, low, high, hidden = self.levels[level]
        most = np.bitwise_count(bits[a, None] & bits[None, b]).sum(axis=2).astype(np.int64)
        most += np.minimum(hidden[a, None], hidden[None, b])
        most = np.minimum(most, np.minimum(high[a, None], high[None, b]))
        least_union = np.maximum(low[a, None] + low[None, b] - most, np.maximum(low[a, None], low[None, b]))
        return 100 * most >= PERCENT * least_union


def link_block(ids: list[int], sets: list[np.ndarray], side: list[int], links: Links) -> None:
    """Link the similar sets of one block; of a split one, only across its sides."""
    across = len(set(side)) > 1
    if len(ids) <= LEAF:
        for i in range(len(ids)):
            for j in range(i):
                if not (across and side[i] == side[j]) and links.root(ids[i]) != links.root(ids[j]) and similar(sets[i], sets[j]):
                    links.join(ids[i], ids[j])
        return
    order = sorted(range(len(ids)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    ids, sets, side = ([x[i] for i in order] for x in (ids, sets, side))
    tree = Tree(sets)
    top = len(tree.levels) - 1
    todo = [(top, 0, 0)]
    while todo:
        level, x, y = todo.pop()
        fan = LEAF if level == 1 else 4
        n = len(tree.levels[level - 1][0])
        a, b = slice(x * fan, min(n, (x + 1) * fan)), slice(y * fan, min(n, (y + 1) * fan))
        for i, j in np.argwhere(tree.may_link(level - 1, a, b)).tolist():
            i, j = i + a.start, j + b.start
            if i < j or (i == j and level == 1):
                continue
            if level > 1:
                todo.append((level - 1, i, j))
            elif not (across and side[i] == side[j]) and links.root(ids[i]) != links.root(ids[j]) and similar(sets[i], sets[j]):
                links.join(ids[i], ids[j])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by block; a block may run over several batches."""
    links, block = Links(), None
    ids, sets, side = [], [], []
    for batch in batches:
        keys = list(zip(*(batch.column(c).to_pylist() for c in ("token", "part"))))
        for key, doc, own, tokens in zip(keys, batch.column("doc").to_pylist(), batch.column("side").to_pylist(), batch.column("tokens")):
            if key != block:
                if len(ids) > 1:
                    link_block(ids, sets, side, links)
                block, ids, sets, side = key, [], [], []
            ids.append(doc)
            side.append(own)
            sets.append(np.frombuffer(tokens.as_py(), np.uint32))
    if len(ids) > 1:
        link_block(ids, sets, side, links)
    pairs = [(x, links.root(x)) for x in list(links.above)]
    pairs = [p for p in pairs if p[0] != p[1]]
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by overlapping word shingles.

    Two documents link when they share at least 75 % of all their distinct
    shingles of five words.  Returns the id, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, a row for every input
    row.  Null and empty texts have no shingles and link to nothing.  Rows that
    repeat an id count as one place in the graph; those without one come last.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "similarity")
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_column).alias("text"))

    def describe(batches):
        for batch in batches:
            sizes, keys, least = [], [], []
            for s in shingle_sets(batch.column("text")):
                sizes.append(len(s))
                keys.append(int(np.bitwise_xor.reduce(texts.mix(s + np.uint64(1)), initial=np.uint64(len(s))).view(np.int64)))
                least.append(s[:SKETCH].view(np.int64))
            columns = [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(least, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "size", "class", "least"])

    sets = staging.table(docs.mapInArrow(describe, "doc long, size long, class long, least array<long>"), "sets")
    full = sets.filter("size > 0")
    classes = staging.table(
        full.groupBy("class", "size").agg(F.min(F.struct("doc", "least")).alias("head")).select("class", "size", "head.*"), "classes"
    )
    tokens = classes.select(F.explode("least").alias("token")).groupBy("token").count().filter("count > 1")
    tokens = staging.table(tokens, "tokens")
    shared = key_filter(tokens, "token")
    # At most one shingle in BLOCK_SETS entries of all sketches is so frequent.
    frequent = {r.token: -(-r["count"] // BLOCK_SETS) for r in tokens.filter(F.col("count") > BLOCK_SETS).collect()}
    split = spark.sparkContext.broadcast(frequent)
    heads = key_filter(classes.select(F.xxhash64("doc").alias("doc")), "doc")

    def send(batches):
        for batch in batches:
            ids, marks = batch.column("doc").to_pylist(), np.asarray(batch.column("mark"))
            stands = passes(heads.value, marks)
            rows, held_bytes = [], 0
            for doc, mark, stand, s in zip(ids, marks.tolist(), stands, shingle_sets(batch.column("text"))):
                least = s[:SKETCH].view(np.int64)
                if not stand or not len(s):
                    continue
                known = passes(shared.value, least)
                if len(s) > SKETCH and known.sum() < LEAST_SHARED:
                    continue
                order = sorted(least.tolist(), key=split.value.__contains__)  # frequent shingles come last
                chosen = set(order[: min(BLOCKS, len(s) - _needed(len(s)) + 1)])
                held = np.unique(s.astype(np.uint32)).tobytes()
                for token in (t for t, k in zip(least.tolist(), known) if k and t in chosen):
                    parts = split.value.get(token, 1)
                    own = mark % parts
                    for other in range(parts):
                        low, high = sorted((own, other))
                        rows.append((token, low * parts + high, own, doc, held))
                        held_bytes += len(held) + 100  # and what the row itself takes
                        if held_bytes > SENT_BYTES:
                            yield _batch(rows)
                            rows, held_bytes = [], 0
            if rows:
                yield _batch(rows)

    marked = docs.withColumn("mark", F.xxhash64("doc"))
    sent = marked.mapInArrow(send, "token long, part long, side long, doc long, tokens binary")
    sent = sent.repartition("token", "part").sortWithinPartitions("token", "part")
    edges = staging.table(sent.mapInArrow(_link, "a long, b long"), "edges")
    components = connected_components(edges, "similarity-components")
    groups = classes.select("class", "size", F.col("doc").alias("head"))
    groups = groups.join(components, F.col("head") == F.col("node"), "left")
    groups = staging.table(groups.select("class", "size", F.coalesce("component", "head").alias("component")), "groups")
    staging.drop("classes", "tokens", "edges")
    out = sets.select("doc", "size", "class").join(groups, ["class", "size"], "left")
    return out.select(
        F.nullif("doc", F.lit(NO_ID)).alias(id_column),
        F.col("size").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc"), F.lit(NO_ID)).alias("component_id"),
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["token", "part", "side", "doc", "tokens"])
