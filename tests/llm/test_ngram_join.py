"""The Jaccard join against a brute-force comparison of every pair."""

import itertools
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa

from railpulse.llm import ngram_join
from railpulse.llm.ngram_join import near_duplicate_groups
from railpulse.llm.shingles import shingle_set
from railpulse.llm.storage import BATCH_BYTES


def plain_set(text, width):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w]
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


def plain_components(texts, width, percent):
    sets = {i: plain_set(t, width) for i, t in texts.items()}
    lowest = {i: i for i in texts}
    links = [
        (a, b)
        for a, b in itertools.combinations(sorted(texts), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    for _ in texts:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return {i: (len(sets[i]), lowest[i]) for i in texts}


def edited(words, times, rng):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = {}
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 20, 90, 300]))
        if base % 3 == 0:
            words += passage
        for copy in range(9):
            texts[len(texts) * 7 + 3] = edited(words, copy // 2, rng)
    chain = rng.choices(vocabulary, k=120)
    for _ in range(10):
        texts[len(texts) * 7 + 3] = " ".join(chain)
        chain = edited(chain, 2, rng).split()
    odd = [None, "", " \n\t ", "one", "ONE", "one two three", "One  two\nthree", "É a b c", "é a b c", "x " * 5000, "x y", "x y"]
    for text in odd:
        texts[len(texts) * 7 + 3] = text
    return texts


def test_components_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash", 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string, size int")
    for width, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width, percent).collect()}
        assert got == plain_components(texts, width, percent)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).count() == 0


def test_shingle_hashes_separate_what_words_separate():
    texts = [t for t in made_up_texts().values() if t]
    assert [len(shingle_set(t, 4)) for t in texts] == [len(plain_set(t, 4)) for t in texts]


def test_repeated_shingles_are_counted_in_portions(monkeypatch):
    texts = list(made_up_texts().values())
    batches = [pa.RecordBatch.from_pydict({"text": pa.array(t, pa.string())}) for t in (texts[:50], [], texts[50:])]

    def counted():
        return [(s, n) for b in ngram_join._repeated_shingles(iter(batches), 4) for s, n in zip(*b.to_pydict().values())]

    held = Counter(s for t in texts for s in shingle_set(t, 4).view("int64").tolist())
    assert dict(counted()) == {s: n for s, n in held.items() if n > 1}
    monkeypatch.setattr(ngram_join, "SHINGLES_AT_ONCE", 250)
    sums = Counter()
    for shingle, n in counted():
        sums[shingle] += n
    assert sums and all(2 <= n <= held[s] for s, n in sums.items())


def test_counting_shingles_takes_no_more_memory_for_more_texts():
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(words[i % 2000 :] + words[: i % 2000]) for i in range(5000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in ngram_join._repeated_shingles(iter([batch]), 4))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 64e6


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('many words ', 50000) || id AS text").coalesce(1)
    near_duplicate_groups(docs)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r.size for r in docs.mapInArrow(sizes, "size long").collect()) < BATCH_BYTES + 1_000_000
