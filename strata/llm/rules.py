"""Quality rules whose cutoffs keep a promise about good documents.

A ladder of levels tightens all rules step by step.  For each stratum, the
good documents among labelled ones show how many would be rejected at each
level, and an exact binomial test decides how far up the ladder a stratum may
go: with the chosen confidence, for all strata together, no more than the
stated share of its good documents is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.frames import WORD, column, text_of, written

#: The share of good documents that may be rejected, and the chance that any stratum breaks it.
RISK, DOUBT = 0.02, 0.05
LEVELS = 20
#: For each rule, the cutoff at the first and at the last level; above it a document is rejected.
LADDER = {
    "repeat_share": (0.6, 0.1),
    "symbol_share": (1.5, 0.1),
    "dup_line_share": (0.8, 0.1),
    "word_length": (40.0, 12.0),
}
#: Every document needs this many words, and may not have more than half of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50


def let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the array."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (width - 1)),
                          lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(width)]))

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.transform(
            F.filter(s, lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"]))
        return let(F.array_sort(again), lambda p: F.aggregate(
            F.transform(p, lambda i, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - i, F.lit(width)))), F.lit(0), lambda a, b: a + b))

    return F.when(F.size(words) <= width, F.lit(0)).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))))


def measured(docs: DataFrame, stratum: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The counts that rules rest on, one row per document, with its stratum."""
    t = text_of(text)
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
    # Kept apart from the counts, so that each array is made once.
    parts = docs.select(column(key).alias("doc_id"), column(stratum).alias("stratum"), F.regexp_extract_all(t, F.lit(WORD), F.lit(0)).alias("words"),
                        lines.alias("lines"), F.regexp_count(t, F.lit("[#*$%&|<>]")).alias("n_symbols"))
    return parts.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), F.col("stratum").cast("string")), F.lit("")).alias("stratum"),
        F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def rejecting_level() -> Column:
    """The first level that rejects a document, ``LEVELS + 1`` if none does."""
    words = F.greatest("n_words", F.lit(1))
    values = {"repeat_share": F.col("n_repeat_words") / words, "symbol_share": F.col("n_symbols") / words,
              "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "word_length": F.col("word_chars") / words}
    steps = [F.floor((F.lit(loose) - values[name]) / ((loose - strict) / (LEVELS - 1))) + 2 for name, (loose, strict) in LADDER.items()]
    return F.greatest(F.lit(1), F.least(F.lit(LEVELS + 1), *steps)).cast("int")


def _log_gamma(x: Column) -> Column:
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5)))
    shift = F.log(x)
    for k in range(1, 8):
        shift = shift + F.log(x + k)
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of ``k`` or fewer hits in ``n`` trials of chance ``p``; 1 where
    ``k`` is not below the expected number."""
    top = _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    # From k downwards the terms shrink; beyond these they no longer count in double precision.
    terms = F.least(k, F.ceil(50 + 12 * F.sqrt(n * p))).cast("int")
    start = F.struct(F.lit(0.0).alias("sum"), F.exp(top).alias("term"))
    summed = F.aggregate(F.sequence(F.lit(0), terms), start, lambda s, i: F.struct(
        (s["sum"] + s["term"]).alias("sum"), (s["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term")), lambda s: s["sum"])
    return F.when(k >= n * p, F.lit(1.0)).otherwise(summed)


def certified_levels(good: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """For each stratum of good documents, the highest level it may use.

    ``good`` has ``stratum`` and ``level`` (the first one that rejects).
    Levels are tested from the mildest on, up to the first that fails, so
    only the number of strata calls for a correction (Bonferroni).
    """
    counts = good.groupBy("stratum").agg(F.count(F.lit(1)).cast("double").alias("n"), *[
        F.count_if(F.col("level") <= j).cast("double").alias(f"k{j}") for j in range(1, LEVELS + 1)])
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    tested = counts.select("stratum", "n", (F.lit(doubt) / strata).alias("least"), F.posexplode(F.array(*[f"k{j}" for j in range(1, LEVELS + 1)])).alias("step", "k"))
    failed = tested.withColumn("p", binomial_tail(F.col("k"), F.col("n"), risk)).groupBy("stratum").agg(
        F.min(F.when(F.col("p") > F.col("least"), F.col("step"))).alias("failed"))
    return failed.select("stratum", F.coalesce("failed", F.lit(LEVELS)).alias("allowed"))


def judged(docs: DataFrame, good: DataFrame, stratum: str = "lang", key: str = "doc_id", text: str = "text",
           risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """Judge every document by the rules that its stratum may use.

    ``good`` holds the keys of documents known to be good.  The result has one
    row per input row: ``doc_id``, the counts, ``base_failed`` (too short, or
    mostly repeated) and ``kept``.  NULL texts count as empty and fail for
    their length; NULL is a stratum of its own.  A stratum with too few good
    documents to prove anything rejects by the base rules alone.
    """
    rows = written(measured(docs, stratum, key, text).withColumn("level", rejecting_level()), "measured")
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = rows.withColumn("base_failed", base)
    known = good.select(column(key).alias("doc_id")).distinct()
    allowed = certified_levels(rows.filter("not base_failed").join(known, "doc_id", "left_semi"), risk, doubt)
    verdict = ~F.col("base_failed") & (F.col("level") > F.coalesce("allowed", F.lit(0)))
    return rows.join(allowed, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", verdict.alias("kept"))
