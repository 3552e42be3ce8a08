"""Shared passages are found wherever they stand, and nothing else is."""

import random

from railpulse.llm.repeated_passages import chunk_ends, repeated_passages


def test_shared_passages(spark):
    rng = random.Random(2)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9))) for _ in range(words))

    passages = [prose(55) for _ in range(20)]
    rows = [(i, prose(rng.randint(5, 300)), 0) for i in range(200)]
    for n, passage in enumerate(passages):
        rows += [(1000 + 10 * n + c, f"{prose(rng.randint(0, 40))} {passage} {prose(30)}", 0) for c in range(3)]
    rows += [(5000, None, 0), (5001, "", 0), (5002, "same " * 4000, 0), (5003, "short", 0), (5004, "short", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, end int").repartition(4)
    texts = {i: t for i, t, _ in rows}
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1000 + 10 * n + c for n in range(20) for c in range(3)}
    for row in found:
        passage = passages[(row.doc_id - 1000) // 10]
        assert texts[row.doc_id].encode()[row.start : row.end].decode(errors="ignore").strip() in f" {passage} "
        assert row.first_doc_id == row.doc_id // 10 * 10 and row.kept == (row.doc_id % 10 == 0)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_copies_that_share_a_fragment_with_an_earlier_document(spark):
    rng = random.Random(5)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefghiklmnoprst", k=rng.randint(2, 9))) for _ in range(words))

    fragment = prose(40)
    copied = f"{prose(150)} {fragment} {prose(150)}"
    texts = {1: f"{prose(60)} {fragment} {prose(60)}", 2: copied, 3: copied}
    found = repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    left = {i: bytearray(t.encode()) for i, t in texts.items()}
    for row in sorted(found, key=lambda r: -r.start):
        if not row.kept:
            del left[row.doc_id][row.start : row.end]
    assert not left[3] and {r.first_doc_id for r in found if r.doc_id == 3} == {1, 2}
    before, after = copied.encode().split(fragment.encode())
    # The chunks at the fragment's edges also hold some of the words around it.
    assert before[:-70] in left[2] and after[70:] in left[2] and fragment.encode() in left[1]
    assert len(left[2]) < len(copied)


def test_cuts_depend_on_content_alone():
    text = random.Random(3).randbytes(5000)
    ends, moved = set(chunk_ends(text).tolist()), set((chunk_ends(b"inserted" + text) - 8).tolist())
    assert {e for e in ends if e > 600} == {e for e in moved if e > 600}
    assert max(chunk_ends(b"x" * 5000)) == 5000 and len(chunk_ends(b"")) == 0
