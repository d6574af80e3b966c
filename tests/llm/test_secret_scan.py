import base64
import random
import re
import string

import pytest

from joblog.llm.secret_scan import find_secrets, scan_secrets

# All credentials below are made up for these tests.
KEY = "q7Zp0LxV2mTn8RbK4sWd9YcJ"


def test_patterns_and_spans():
    text = f"é token: {KEY} and API_KEY='short' x AKIA{'Q7' * 8} {'0a' * 16} {'0a' * 15}f"
    found = [(text[s:e], kind) for s, e, kind in find_secrets(text)]
    assert found == [(f"token: {KEY}", "assign"), (f"AKIA{'Q7' * 8}", "access"), ("0a" * 16, "hex")]
    # A failed match still uses up its text.
    assert find_secrets("token=secret= abcdefghij") == []
    assert find_secrets("ſecret=abcdefghij") == []


def test_new_strings_are_told_from_known_ones():
    new = f"the signing auth value for the client is {KEY} as given"
    assert [new[s:e] for s, e, kind in find_secrets(new) if kind == "novel"] == [KEY]
    assert find_secrets(f"the harmless value of the item is {KEY} as given") == []
    known = "load_auth_settings_v2_main and auth load_auth_settings_v2_main again"
    assert find_secrets(known) == []


@pytest.mark.parametrize("characters", ["0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", string.ascii_letters + string.digits + "+/"])
@pytest.mark.parametrize("length", [24, 64, 128, 300, 500, 2000])
def test_long_random_keys_are_new(characters, length):
    rng = random.Random(length)
    for _ in range(10):
        key = "A1" + "".join(rng.choices(characters, k=length - 2))
        text = f"the signing_key of the client is {key} as given"
        assert [text[s:e] for s, e, _ in find_secrets(text)] == [key]


def test_signed_tokens_are_new_and_long_names_are_not():
    encode = lambda raw: base64.urlsafe_b64encode(raw).decode().rstrip("=")
    claims = b'{"name": "value of the claim", "scope": "read write", "id": 1234567}' * 6
    token = ".".join(map(encode, (b'{"alg":"HS256","typ":"JWT"}', claims, random.Random(4).randbytes(32))))
    text = f"authorization: bearer {token}"
    assert [text[s:e] for s, e, _ in find_secrets(text)] == [token]
    name = "_".join(["the_settings_of_the_client_that_reads_the_main_table_and_writes_the_other_one"] * 3) + "_v2"
    assert find_secrets(f"auth {name}") == []


def test_every_row_and_piece_agrees_with_one_text(spark, make_docs):
    long = ("word " * 300 + f"secret={KEY} " + "f" * 40 + " ") * 400
    rows = [(1, None), (2, ""), (3, long), (3, "f" * 31), (4, "f" * 32), (None, f"private use of {KEY}")]
    got = scan_secrets(make_docs(rows).selectExpr("*", "1 as id", "2 as findings")).collect()
    result = sorted((r.doc_id or 0, [tuple(x) for x in r.findings]) for r in got)
    assert result == sorted((i or 0, find_secrets(t or "")) for i, t in rows)
    assert len(re.findall("secret=", long)) * 2 == max(len(f) for _, f in result)
