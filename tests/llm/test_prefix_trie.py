import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from railpulse.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_trie(rows):
    """The same counts from a set of members per prefix."""
    members, ends = defaultdict(set), defaultdict(set)
    for conv_id, turns in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].add((conv_id, path))
        ends[path].add(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        yield path
        for child in children[path]:
            yield from below(child)

    found = []
    for path in members:
        tree = list(below(path))
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in tree if p)
        parent = min(members[path[:-1]])[0] if path else None
        listed = ",".join(map(str, sorted(ends.get(path, ()))))
        found.append((min(members[path])[0], len(path), parent, len(members[path]), len(children[path]),
                      sum(not children[p] for p in tree), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(found, key=str)


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def made_up_conversations(seed, count, variety):
    """Conversations invented for the test; few distinct turns make them share many prefixes."""
    rng = random.Random(seed)
    return [
        (i * 7919, [(rng.choice(["user", "assistant"]), "word " * rng.randrange(variety)) for _ in range(rng.randrange(7))])
        for i in range(count)
    ]


def test_equals_sets_of_members(spark):
    rows = made_up_conversations(1, 600, 3)
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges, although the table is small
    try:
        assert as_rows(prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)


def test_copies_and_very_long_conversations(spark):
    long = [("user", f"turn {i}") for i in range(1500)]
    copies = [(i * 1000, [("user", "hello there"), ("assistant", "hi")]) for i in range(300)]
    rows = [*copies, (5, long), (6, long[:1400]), (7, [*long[:10], ("user", "bye")])]
    found = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 1 + 2 + 1500 + 1
    assert found[0, 0].n_convs == 303 and found[0, 0].n_children == 2 and found[0, 0].n_leaves == 3
    assert found[0, 0].saved_tokens == 299 * 3 + 2 * 2 * 10 + 2 * 1390
    assert found[0, 2].ends_sha256 == hashlib.sha256(",".join(str(i * 1000) for i in range(300)).encode()).hexdigest()


def test_odd_rows(spark):
    rows = [
        (1, None), (2, []), (3, [(None, None)]), (3, [(None, None)]), (4, [("", "")]),
        (5, [("u", "a b")]), (5, [("u", "a b"), ("u", "c")]), (6, [("ua", " b")]), (-1, [("u", "a b")]),
    ]
    df = spark.createDataFrame([*rows, (None, [("u", "a b")])], SCHEMA).withColumn("key", F.lit(1)).withColumn("depth", F.lit(2))
    assert as_rows(prefix_trie(df)) == plain_trie(rows)
    assert prefix_trie(df.limit(0)).count() == 0
