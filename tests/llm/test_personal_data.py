"""Personal data in texts that the test makes up; all numbers and addresses are invented."""

from __future__ import annotations

import re

import pytest

from tallyframe.llm.personal_data import personal_data, trusted_contexts

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
DOCS = "doc_id long, text string, row string, found int, kind int"


def is_card(digits):
    doubled = [int(c) * 2 if k % 2 else int(c) for k, c in enumerate(reversed(digits))]
    return 16 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def known_spans(text):
    """The spans of known forms, by searching with each pattern in turn."""
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "card" and is_card(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15
                    or kind == "ip" and all(int(x) < 256 for x in m.group().split("."))):
                out.append((kind, m.start(), m.end()))
    return out


def spans(frame):
    return [(r.doc_id, [(s.kind, s.start, s.end) for s in r.found]) for r in frame.collect()]


@pytest.fixture(scope="module")
def texts():
    card = "4111 1111-1111 1111"
    return [
        "ä😀 mail a.b@c.d%e@f.gh or x@y@z.example.org. @no a@b", "1.2.3.4.5.6.7.8 and 256.1.1.1 000.0.0.0255",
        f"card {card} or {card} 4 and 4111111111111112", "+1 (234) 555-0199 +49 1 2 3 +1 234567890123456",
        "+12345678.", "", None, " \n", "😀" * 9 + card + "x" * 30_000 + "@a.b " + "7" * 30_000,
        " ".join(f"u{k}@mail.example.com" for k in range(3000)), "1-2 3" * 4000]


def test_known_forms_equal_plain_search(spark, texts):
    rows = [(k, t, "x", 1, 2) for k, t in enumerate(texts)] + [(0, texts[0], "x", 1, 2), (None, texts[2], "x", 1, 2)]
    got = spans(personal_data(spark.createDataFrame(rows, DOCS).repartition(3)))
    key = lambda x: (x[0] is None, x[0] or 0)
    known = [(i, [s for s in found if s[0] != "context"]) for i, found in got]
    assert sorted(known, key=key) == sorted(((r[0], known_spans(r[1])) for r in rows), key=key)


def test_words_before_known_identifiers_find_others(spark):
    rows = [(k, f"Please call me +1 234 555-01{k:02d} today") for k in range(12)]
    rows += [(20, "or call me (555-0123), thanks"), (21, "order number 20230401 of today"),
             (22, "call me maybe"), (23, "so call   me\n555-0199x")]
    # after these words stand as many other strings as identifiers
    rows += [(30 + k, f"see page a{k}@mail.example.com") for k in range(5)]
    rows += [(40 + k, f"see page 1000{k}") for k in range(5)]
    got = dict(spans(personal_data(spark.createDataFrame(rows, "doc_id long, text string"))))
    found = {i: [rows_text[s:e] for kind, s, e in x if kind == "context"]
             for i, x in got.items() for rows_text in [dict(rows)[i]]}
    assert {i: x for i, x in found.items() if x} == {20: ["555-0123"], 23: ["555-0199x"]}


def test_no_documents(spark):
    assert personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_strings_lend_trust_between_contexts(spark):
    edges = [(1, k, 3) for k in range(4)] + [(2, k, 3) for k in range(10, 13)]
    # string 50 follows both contexts, 60 to 62 only the second
    edges += [(1, 50, None), (2, 50, None)] + [(2, k, None) for k in (60, 61, 62)] + [(3, 70, 3)]
    frame = spark.createDataFrame(edges, "context long, string long, kind int")
    trust = lambda rounds: {r.context: round(r.trust, 4) for r in trusted_contexts(
        frame, trust=0.0, rounds=rounds).collect()}
    assert trust(0) == {1: 0.8, 2: 0.4286}
    assert trust(1) == {1: round((4 + 3 / 7) / 5, 4), 2: round((3 + 0.8) / 7, 4)}
