"""Remove long strings that occur more than once anywhere in a corpus.

The method is that of distributed suffix sorting with a cover of sampled
positions: name the sampled suffixes by a stretch of text long enough to
decide most comparisons, sort the names, keep only those that are not unique,
and settle the suffixes between samples by comparing them with their equals.
The samples are chosen by content (see :mod:`joblog.llm.repeats`), which keeps
about one position in twenty, and a name covers all that a 200-byte prefix
can reach, so that one round of naming is enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblog.llm import texts
from joblog.llm.repeats import NO_ID, Cutting, byte_symbols, covered, cut_out, keyed, repeated_spans

WINDOW_BYTES = 200
ANCHOR_BYTES = 160


def remove_repeated_strings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_BYTES
) -> DataFrame:
    """Each document without the bytes of strings that also start elsewhere.

    A string is ``window`` bytes of one text in UTF-8; places may overlap and
    may lie in the same text.  Returns the id, ``kept_bytes``, ``n_bytes`` and
    ``n_spans`` (unbroken stretches removed), a row for every input row.  A null
    text is empty.  A repeated row is a second place for each of its strings.
    """
    keys = keyed(docs, id_column, text_column)
    cut = Cutting(byte_symbols, window, max(1, min(ANCHOR_BYTES, window * 4 // 5)))
    spans = repeated_spans(keys, cut, earlier_only=False, job="strings")

    def drop(batches):
        for batch in batches:
            kept, total, runs = [], [], []
            for row, data, offsets in texts.pieces(batch.column("text")):
                for i in range(len(offsets) - 1):
                    text = data[offsets[i] : offsets[i + 1]]
                    gone = covered(batch.column("spans"), row + i, len(text))
                    kept.append(text[~gone].tobytes())
                    total.append(len(text))
                    runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum()))
            columns = [batch.column("doc"), pa.array(kept, pa.binary()), pa.array(total, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "kept_bytes", "n_bytes", "n_spans"])

    rows = cut_out(keys, spans, drop, "doc long, kept_bytes binary, n_bytes long, n_spans long")
    return rows.select(F.nullif("doc", F.lit(NO_ID)).alias(id_column), "kept_bytes", "n_bytes", "n_spans")
