"""Personal data in whole texts: fixed patterns, then identifiers learned from context.

Matches of the fixed patterns are the seeds. The words in front of a seed form a
lexical pattern; patterns and the strings they introduce make a graph. In each round
a pattern is scored by how many of its strings are known identifiers, and a string by
the patterns that introduce it; strings with a high score become known. What is known
at the end is marked wherever such a pattern introduces it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.storage import stored

_LOCAL = "[A-Za-z0-9._%+-]"
# A run of characters is tried from its start alone (or from where the last match
# ended), and is never given back, so that long runs cost no more than short ones.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
# Strings that may turn out to be identifiers: an address at a host without dots, groups
# of digits with single spaces between them, an area code in brackets and its number, or
# a few letters and then six places or more of digits, hyphens, dots and slashes.
CANDIDATE = (
    r"(?<![A-Za-z0-9._%+@-])(?:"
    rf"{_LOCAL}++@[A-Za-z0-9-]++(?!\.[A-Za-z0-9])"
    r"|[0-9]{1,4}+(?:\x20[0-9]{2,4}+){2,6}+"
    r"|\([0-9]{1,5}+\)[\x20.-]?+[0-9]{2,8}+(?:[\x20.-][0-9]{2,8}+){0,4}+"
    r"|[A-Za-z]{0,6}+-?+[0-9][0-9./-]{4,30}[0-9]"
    r")(?![A-Za-z0-9@])"
)
CONTEXT = r"\p{L}++[^\p{L}\n]++\p{L}++[^\p{L}\n]*+$"
ROUNDS = 3
LEAST_KNOWN = 3
LEAST_SCORE = 0.8


def _passes(kind: Column, match: Column) -> Column:
    """The checks that a match of each kind must pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d > "4", 9).otherwise(0)),
    )
    luhn = F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", match.rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & F.when(F.length(digits) <= 19, luhn))
        .when(kind == "phone", F.length(digits).between(10, 15))
    )


def _located(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every match: ``doc_id, text_key, kind, start, end, match, before``.

    The pieces between matches give the places; they are cut only where there are matches.
    """
    found = texts.select(
        "doc_id", "text_key", "text",
        F.explode(F.array(*[
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("matches"),
                F.lit(pattern).alias("pattern"),
            )
            for kind, pattern in patterns.items()
        ])).alias("of"),
    ).where(F.size("of.matches") > 0)
    pieces = F.coalesce(*[F.when(F.col("of.kind") == k, F.split("text", p, -1)) for k, p in patterns.items()])
    rows = found.select(
        "doc_id", "text_key", "of.kind", F.posexplode(F.arrays_zip(pieces.alias("before"), F.col("of.matches").alias("match")))
    ).select("doc_id", "text_key", "kind", "pos", F.col("col.before").alias("before"), F.col("col.match").alias("match"))
    onward = Window.partitionBy("doc_id", "text_key", "kind").orderBy("pos")
    end = F.sum(F.length("before") + F.coalesce(F.length("match"), F.lit(0))).over(onward)
    return (
        rows.select("doc_id", "text_key", "kind", "match", F.right("before", F.lit(80)).alias("before"), end.alias("end"))
        .where("match IS NOT NULL")
        .withColumn("start", F.col("end") - F.length("match"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of ``docs``: ``doc_id, text_key`` (a hash that tells texts of one id apart)
    and ``spans``, an array of ``start, rank, kind, end, base`` in order, with places in
    code points and exclusive ends. ``base`` marks matches of the fixed patterns.
    Null and empty texts have no spans; repeated rows get the same spans.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # Every pattern needs a digit or an @ sign.
    texts = keyed.where(F.col("text").rlike("[0-9@]")).dropDuplicates(["doc_id", "text_key"])
    located = stored(_located(texts, PATTERNS | {"candidate": CANDIDATE}))
    base = located.where((F.col("kind") != "candidate") & _passes(F.col("kind"), F.col("match")))
    learned = _discovered(base, _free_candidates(base, located.where("kind = 'candidate'")))
    columns = ["doc_id", "text_key", "kind", "start", "end"]
    spans = (
        base.select(*columns, F.lit(True).alias("base"))
        .unionByName(learned.select(*columns, F.lit(False).alias("base")))
        .withColumn("rank", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")))
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end", "base"))).alias("spans"))
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return (
        keyed.select("doc_id", "text_key")
        .join(spans, ["doc_id", "text_key"], "left")
        .select("doc_id", "text_key", F.coalesce("spans", none).alias("spans"))
    )


def _free_candidates(base: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates that overlap no match of a fixed pattern."""
    both = base.withColumn("fixed", F.lit(True)).unionByName(candidates.withColumn("fixed", F.lit(False)))
    onward = Window.partitionBy("doc_id", "text_key").orderBy("start", F.desc("fixed"))
    before = F.max(F.when(F.col("fixed"), F.col("end"))).over(onward.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("fixed"), F.col("start"))).over(onward.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return both.withColumn("free", free).where("free AND NOT fixed").drop("free", "fixed")


def _discovered(base: DataFrame, candidates: DataFrame) -> DataFrame:
    """Candidates that high-confidence patterns introduce, with the kind of their seeds."""
    context = F.lower(F.regexp_replace(F.regexp_extract("before", CONTEXT, 0), r"[^\p{L}]+", " "))
    seeds = base.withColumn("context", context).where("context <> ''")
    open_ = stored(candidates.withColumn("context", context).where("context <> ''"))
    edges = stored(
        seeds.select("context", F.col("match").alias("instance"), F.col("kind").alias("seed"))
        .unionByName(open_.select("context", F.col("match").alias("instance"), F.lit(None).cast("string").alias("seed")))
        .distinct()
    )
    known = edges.where("seed IS NOT NULL").select("instance", F.col("seed").alias("kind")).distinct()
    for _ in range(ROUNDS):
        scored = _pattern_scores(edges, known)
        instances = (
            edges.where("seed IS NULL")
            .join(scored, "context")
            .groupBy("instance", "kind")
            .agg((1 - F.exp(F.sum(F.log(1 - F.least("score", F.lit(0.99)))))).alias("score"))
            .where(F.col("score") >= LEAST_SCORE)
            .select("instance", "kind")
        )
        known = stored(known.unionByName(instances).distinct())
    trusted = _pattern_scores(edges, known).where(F.col("score") >= LEAST_SCORE)
    best = trusted.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("learned"))
    return open_.join(best, "context").withColumn("kind", F.col("learned"))


def _pattern_scores(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Per pattern and kind, the share of its distinct strings known to be of that kind."""
    totals = edges.groupBy("context").agg(F.count_distinct("instance").alias("strings"))
    right = edges.select("context", "instance").distinct().join(known, "instance").groupBy("context", "kind").count()
    return (
        right.where(F.col("count") >= LEAST_KNOWN)
        .join(totals, "context")
        .select("context", "kind", (F.col("count") / F.col("strings")).alias("score"))
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every found span replaced by its kind, such as ``<EMAIL>``.

    Where spans overlap, the first one's mark stands for all of them. Other columns,
    null texts and repeated rows stay as they are.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    marks = found.select(F.col("doc_id").alias("found_id"), "text_key", "spans")
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(
        marks, (F.col("doc.doc_id") == F.col("found_id")) & (F.xxhash64("doc.text") == F.col("text_key")), "left"
    )
    text = F.col("doc.text")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, span: Column) -> Column:
        kept = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        marked = F.concat(done["parts"], F.array(kept, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
        inside = span["start"] < done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.when(inside, done["parts"]).otherwise(marked).alias("parts")
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    clean = F.when(F.col("spans").isNull(), text).otherwise(F.aggregate("spans", start, add, finish))
    return joined.select(*[clean.alias(c) if c == "text" else F.col(f"doc.{c}") for c in docs.columns])
