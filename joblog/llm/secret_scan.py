"""Find credentials in text by pattern and by novelty.

Patterns catch credentials of known shape.  Others give themselves away by
being new: a random key cannot be predicted from the code around it.  For each
longer token near a word such as "key" or "auth", a Zstandard compressor is
primed with the surrounding text and a dictionary of usual identifiers, and
the bytes that the token adds are measured.  Identifiers, file names and
repeated values shrink to a few bytes; a token that shrinks no more than a
random string of its length and alphabet is reported as ``novel``.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from joblog.llm import texts

#: Kinds of findings, in the order in which those with equal starts are listed.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
#: Each match of ASSIGN holds one of these, in lower case.
ASSIGN_HINTS = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=.-]{20,}")
SENSITIVE = re.compile(r"key|secret|token|passw|auth|credential|private|bearer|signature|login", re.IGNORECASE)
IDENTIFIERS = (
    b"password secret token api_key access_key private_key client_id client_secret authorization bearer "
    b"username user_name account config settings default value string number boolean function return import "
    b"class public static const export module version timestamp created_at updated_at description example "
    b"http://www. https://www. .com .org .net .html .json .yaml index main test data path file name type id "
    b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 1234567890"
)
CONTEXT_CHARACTERS = 300
SENSITIVE_WITHIN = 60
#: What a token must add, as a share of what a random string of its kind adds.
NOVEL_SHARE = 0.9

_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_TOKEN = np.isin(np.arange(256), list(b"+/_=.-")) | np.array([chr(b).isalnum() and b < 128 for b in range(256)])


def added_bytes(value: str, surroundings: str) -> int:
    """Bytes that ``value`` adds to a compressed stream that knows its surroundings."""
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + surroundings.encode(), zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        9, write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    squeeze = zstandard.ZstdCompressor(dict_data=primed, compression_params=settings).compress
    return len(squeeze(value.encode())) - len(squeeze(b""))


def alphabet(value: str) -> str:
    """The characters that a random string of the same kind is made of."""
    symbols = "".join(sorted({c for c in value if not c.isalnum()}))
    for letters in ("abcdef", "ABCDEF"):
        if {c for c in value if c.isalpha()} <= set(letters):
            return string.digits + letters + symbols
    kinds = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    return "".join(kind for kind in kinds if not set(kind).isdisjoint(value)) + symbols


@lru_cache(maxsize=4096)
def random_bytes(length: int, characters: str) -> float:
    """Bytes that random strings add on average; long ones shrink by their alphabet."""
    rng = random.Random(length)
    return sum(added_bytes("".join(rng.choices(characters, k=length)), "") for _ in range(5)) / 5


def is_novel(value: str, surroundings: str) -> bool:
    """Whether a token, or a longer part of it between dots, is as new as a random one.

    Signed tokens hold readable parts beside the signature.
    """
    parts = [p for p in value.split(".") if len(p) >= 20 and any(map(str.isdigit, p)) and any(map(str.isalpha, p))]
    return any(
        added_bytes(p, surroundings) >= NOVEL_SHARE * random_bytes(len(p), alphabet(p)) for p in dict.fromkeys([value, *parts])
    )


def _novel(text: str) -> Iterator[tuple[int, int, str]]:
    for found in TOKEN.finditer(text):
        value, (start, end) = found[0], found.span()
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        if not mixed or not SENSITIVE.search(text, max(0, start - SENSITIVE_WITHIN), start):
            continue
        around = text[max(0, start - CONTEXT_CHARACTERS) : start] + text[end : end + CONTEXT_CHARACTERS]
        if is_novel(value, around):
            yield start, end, "novel"


def find_secrets(text: str, long_hex: bool = True, long_token: bool = True) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each finding, in characters, by start and kind.

    Kinds: ``assign`` (a value of eight characters or more given to a password,
    secret, token or API key; the span covers the assignment), ``access`` (AWS
    access key ids), ``hex`` (32 hexadecimal digits or more) and ``novel``,
    which is left out where another finding covers it.
    """
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if long_hex:
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if long_token:
        found += [x for x in _novel(text) if not any(s < x[1] and x[0] < e for s, e, _ in found)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def _has_run(inside: np.ndarray, length: int, offsets: np.ndarray) -> np.ndarray:
    """Which rows hold a run of ``length`` marked bytes (or may, near an edge)."""
    total = np.concatenate(([0], np.cumsum(inside)))
    full = np.concatenate(([0], np.cumsum(total[length:] - total[:-length] == length)))
    last = len(full) - 1
    return full[np.minimum(offsets[1:], last)] > full[np.minimum(offsets[:-1], last)]


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``findings`` of :func:`find_secrets` in each document.

    Returns the id and an array of (start, end, kind), a row for every input
    row.  A null text is empty and has none.
    """

    def run(batches):
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        for batch in batches:
            findings = []
            for _, data, offsets in texts.pieces(batch.column("text")):
                raw = data.tobytes()
                has_hex = _has_run(_HEX[data], 32, offsets)
                has_token = _has_run(_TOKEN[data], 20, offsets)
                digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))[offsets]
                for i in range(len(offsets) - 1):
                    text = raw[offsets[i] : offsets[i + 1]].decode()
                    found = find_secrets(text, has_hex[i], has_token[i] and digits[i + 1] > digits[i])
                    findings.append([{"start": s, "end": e, "kind": k} for s, e, k in found])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(findings, pa.list_(kind))], ["id", "findings"])

    rows = docs.selectExpr(f"`{id_column}` as id", f"`{text_column}` as text")
    schema = f"id {rows.schema['id'].dataType.simpleString()}, findings array<struct<start: long, end: long, kind: string>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
