"""A brute-force, single-process reader of broken export text, for tests only.

It walks the file character by character with a JSON-aware state machine
and returns every complete top-level array element, the partial one, and
page statistics.  Tests compare the distributed repair against it.
"""

from __future__ import annotations

import json


def scan_export(text: str):
    depth = 0
    in_str = False
    esc = False
    start = None
    elements = []
    partial = None
    pages = 0
    page_has_elem = []
    last_close_depth0 = False
    for i, ch in enumerate(text):
        if in_str:
            if esc:
                esc = False
            elif ch == "\\":
                esc = True
            elif ch == '"':
                in_str = False
            continue
        if ch == '"':
            in_str = True
            continue
        if ch in "[{":
            if depth == 0:
                pages += 1
                page_has_elem.append(False)
            if depth == 1:
                start = i
                page_has_elem[-1] = True
            depth += 1
        elif ch in "]}":
            depth -= 1
            if depth == 1 and start is not None:
                elements.append((start, text[start : i + 1]))
                start = None
    if start is not None:
        partial = (start, text[start:])
    stripped = text.rstrip()
    closed = stripped.endswith("]") and depth == 0 and not in_str
    records = []
    invalid = []
    for pos, body in elements:
        try:
            value = json.loads(body)
        except ValueError:
            invalid.append(body)
            continue
        if isinstance(value, dict) and "_id" in value and "_source" in value:
            records.append(value)
        else:
            invalid.append(body)
    empty = sum(1 for h in page_has_elem if not h)
    line_of = None
    if partial is not None:
        line_of = text.count("\n", 0, partial[0]) + 1
    return {
        "records": records,
        "invalid": invalid,
        "partial": None if partial is None else (line_of, partial[1]),
        "pages": pages,
        "empty_pages": empty,
        "truncated": not closed,
    }
