"""Personal data against plain regular expressions, and identifiers learned from context.

All addresses, numbers and names are made up for these tests.
"""

import re

from railpulse.llm.personal_data import KINDS, find_personal_data, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or "", re.ASCII):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 10 <= len(digits) <= 15,
            }[kind]()
            if good:
                out.append((m.start(), rank, kind, m.end()))
    return [(k, s, e) for s, _, k, e in sorted(out)]


TEXTS = [
    None, "", "no data here", "🚇 é a.b@mail.example.com, x@y and a@b.c_d@e.f-g.h.", "@@ a@b.c@d.e %x@c.de",
    "1.2.3.4.5.6.7.8 and 999.1.1.1 or 0001.2.3.255 12.3", "card 4465758382889437 4465758382889437 4465-7583 8288-9437",
    "4111 1111 1111 1111", "call +1 (555) 010-0199 or +44 20 7946 0958. +1 2", "9" * 30000, "1 " * 30000, "a" * 50000 + "@b.c",
    "1.1.1.1 " * 3000, "+1-2-3-4-5-6-7-8-9-0", "a@b.c", "a@b.c",
]


def test_fixed_patterns_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string, kind int")
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in row.spans if s.base] == plain_spans(TEXTS[row.doc_id]), row.doc_id
    assert set(KINDS) == {s.kind for row in rows for s in row.spans if s.base}


def test_contexts_reveal_unseen_identifiers(spark):
    phones = [f"please call back +1 555 010 {i:04}" for i in range(8)]
    texts = [*phones, "Please call back: 555-010-7777 today", "the serial number 555-010-8888 is fine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = {r.doc_id: [s for s in r.spans if not s.base] for r in find_personal_data(docs).collect()}
    assert [(s.kind, texts[8][s.start : s.end]) for s in learned.pop(8)] == [("phone", "555-010-7777")]
    assert not any(learned.values())


def test_contexts_reveal_identifiers_of_other_forms(spark):
    phones = [f"please call back +1 555 010 {i:04}" for i in range(30)]
    mails = [f"please write to user{i}@example.com" for i in range(10)]
    hidden = ["06 12 34 56 78", "212.555.0142", "(212) 555-0142", "212/555/0142", "555-010-7777"]
    texts = [*phones, *mails, *(f"Please call back {h} 3 times." for h in hidden[1:]), f"Please call back {hidden[0]}.",
             "Please write to jane@intranet.", "the serial number 212.555.0143 is fine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(s.kind, texts[r.doc_id][s.start : s.end]) for r in find_personal_data(docs).collect() for s in r.spans if not s.base}
    assert found == {("phone", h) for h in hidden} | {("email", "jane@intranet")}


def test_redact(spark):
    rows = [(1, "é mail a@b.co now 1.2.3.4", "k"), (1, None, "k"), (2, "clean", None), (2, "clean", None), (3, "+1 4111 1111 1111", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    got = redact(docs)
    assert got.columns == docs.columns
    texts = sorted((r.doc_id, r.text or "") for r in got.collect())
    assert texts == [(1, ""), (1, "é mail <EMAIL> now <IP>"), (2, "clean"), (2, "clean"), (3, "<PHONE>")]
    assert redact(docs.limit(0)).count() == 0
