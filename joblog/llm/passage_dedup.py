"""Remove passages that an earlier document already holds.

The method is relative Lempel-Ziv parsing.  The reference is the text that no
earlier document holds, indexed by blocks spread over the cluster.  A document
is parsed greedily: a run of blocks found in the index is one long factor.
Where a factor ends, the windows around its boundary are looked up one by one,
so that a repeat which starts or ends inside a block is found to the word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.llm import texts
from joblog.llm.repeats import NO_ID, Cutting, covered, cut_out, keyed, repeated_spans, word_symbols

WINDOW_WORDS = 13
ANCHOR_WORDS = 5


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Each document without the words of windows that start in an earlier one.

    Words are runs of bytes other than space, tab, newline, vertical tab, form
    feed and carriage return.  Returns the id, ``kept_text`` (the words left,
    joined by one space), ``n_words`` and ``n_removed``, a row for every input
    row.  A null text has no words.  Rows with a null id come after all others;
    rows that repeat an id count as one document and keep what they share.
    """
    keys = keyed(docs, id_column, text_column)
    cut = Cutting(word_symbols, window, min(ANCHOR_WORDS, window))
    spans = repeated_spans(keys, cut, earlier_only=True, job="passages")

    def parse(batches):
        for batch in batches:
            kept, total, removed = [], [], []
            for row, data, offsets in texts.pieces(batch.column("text")):
                start, end, first = texts.words(data, offsets)
                raw = data.tobytes()
                for i in range(len(offsets) - 1):
                    a, b = first[i], first[i + 1]
                    gone = covered(batch.column("spans"), row + i, b - a)
                    stay = np.flatnonzero(~gone) + a
                    kept.append(b" ".join([raw[s:e] for s, e in zip(start[stay].tolist(), end[stay].tolist())]).decode())
                    total.append(b - a)
                    removed.append(gone.sum())
            columns = [batch.column("doc"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "kept_text", "n_words", "n_removed"])

    rows = cut_out(keys, spans, parse, "doc long, kept_text string, n_words long, n_removed long")
    return rows.select(F.nullif("doc", F.lit(NO_ID)).alias(id_column), "kept_text", "n_words", "n_removed")
