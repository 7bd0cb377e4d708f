"""Find licence texts in documents.

Documents are cut into overlapping windows of word shingles, twice as long as
the templates that they may hold, so that some window holds a copy whole.
MinHash bands of the windows retrieve templates: a window and a template that
it holds share at least a quarter of their shingles, so BANDS bands of one value
each miss it with a chance of at most 0.75 ** BANDS, one in ten thousand.  The
share of the template's shingles that the window holds then decides.  All of it
is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a shingle, MinHash bands, and the least share of a template's shingles in a window.
SIZE, BANDS, CONTAINED = 5, 32, 0.8
#: Templates reach every task, so their number is checked.
MAX_TEMPLATES = 5_000
#: Punctuation where a word begins or ends, comment marks included; whitespace is spaces only.
EDGES = r"(?<![^ ])[\p{P}\p{S}]++|(?<![\p{P}\p{S}])[\p{P}\p{S}]++(?![^ ])"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingles(text: Column) -> Column:
    """The hashes of all runs of SIZE words of a text, in order; words have no punctuation at their edges."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    words = F.split(F.trim(F.translate(F.regexp_replace(spaced, EDGES, ""), UPPER, LOWER)), " +")
    runs = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - SIZE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SIZE)]))
    # inside a lambda the words are split once, not once for each run
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= SIZE, runs(w)).otherwise(F.array().cast("array<bigint>")))[0]


def bands(shingles: Column) -> Column:
    """The least value of each of BANDS hash functions, marked with the function's number."""
    least = lambda b: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(b))))
    return F.array(*[F.xxhash64(F.lit(b), least(b)) for b in range(BANDS)])


def scan(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and licence in it: ``key``, license, containment and first_word.

    ``templates`` has columns ``license`` and ``template``.  ``first_word`` is
    where the best window begins.  Null, empty and very short texts and
    templates match nothing.  Repeated rows count once.
    """
    known = templates.select("license", F.array_distinct(shingles(F.col("template"))).alias("own"))
    rows = [r for r in known.limit(MAX_TEMPLATES + 1).collect() if r["own"]]
    if len(rows) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} licence templates")
    spark = docs.sparkSession
    # a template's windows have twice its length, rounded up to a power of two
    sized = [(r["license"], r["own"], 1 << (2 * len(r["own"]) - 1).bit_length()) for r in rows]
    kept = spark.createDataFrame(sized, "license string, own array<bigint>, width int")
    # a band value can only agree where the shingle that gives it does, so other documents need no windows
    every = F.lit(sorted({s for r in rows for s in r["own"]}) or [0])
    holding = docs.select(key, F.explode(F.filter(F.array(shingles(F.col(text))), lambda s: F.arrays_overlap(s, every))).alias("shingles"))
    widths = sorted({w for *_, w in sized}) or [2]
    cut = holding.withColumn("width", F.explode(F.array(*map(F.lit, widths)))).withColumn(
        "first_word", F.explode(F.sequence(F.lit(0), F.greatest(F.size("shingles") - 1, F.lit(0)), F.greatest(F.expr("width div 2"), F.lit(1)).cast("int"))))
    windows = cut.select(key, "width", "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("width")).alias("window"))
    windows = windows.where(F.arrays_overlap("window", every))
    found = windows.withColumn("band", F.explode(F.array_distinct(bands(F.col("window"))))).join(
        F.broadcast(kept.withColumn("band", F.explode(bands(F.col("own"))))), ["width", "band"])
    share = F.size(F.array_intersect("own", "window")) / F.size("own")
    return (
        found.withColumn("containment", share).where(F.col("containment") >= CONTAINED)
        .groupBy(key, "license").agg(F.max(F.struct("containment", (-F.col("first_word")).alias("back"))).alias("best"))
        .select(key, "license", F.col("best.containment").alias("containment"), (-F.col("best.back")).alias("first_word"))
    )
