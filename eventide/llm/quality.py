"""Quality rules: counts of each text, and its likeness to trusted documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import BLANKS, once, words_of

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
BUCKETS = 1 << 17


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds twice or more."""
    n = REPEAT_WINDOW

    def hashed(w: Column) -> Column:
        first = F.slice(w, 1, F.greatest(F.size(w) - n + 1, F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, n)]))

    def repeated(placed: Column) -> Column:
        # Sorted by hash, a repeated window stands beside its equal.
        beside = lambda x, k: F.coalesce(F.get(placed, k)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(placed, lambda x, k: beside(x, k + 1) | beside(x, k - 1)), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, k: F.least(F.lit(n), F.coalesce(F.get(starts, k + 1) - s, F.lit(n))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(distinct, F.lit(0)).otherwise(once(once(placed, repeated), covered))

    return once(once(words, hashed), count).cast("long")


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """For each of the BUCKETS log p(trusted) - log p(corpus), of the words and word pairs that fall into it.

    The corpus model counts those of all ``docs``, the trusted model those of
    all documents named in ``trusted``, whose ids every task holds in memory.
    The trusted model leans on the corpus by as many words as it has itself,
    so a word it doesn't know weighs log 1/2 and no single one decides.
    Without trusted texts all weights are 0.
    """
    ids = trusted.select(F.col(id_col).alias("__id")).where("__id IS NOT NULL").distinct()
    marked = docs.join(F.broadcast(ids), F.col(id_col) == F.col("__id"), "left")
    words = marked.select(F.col("__id").isNotNull().cast("int").alias("t"), words_of(F.col(text_col)).alias("word"))
    pairs = words.select("t", F.inline(F.arrays_zip("word", F.slice("word", 2, F.greatest(F.size("word"), F.lit(1))).alias("after"))))
    buckets = F.explode(F.array(_bucket(F.col("word")), _bucket(F.col("after"), F.col("word")))).alias("bucket")
    counts = pairs.select("t", buckets).groupBy("bucket").agg(F.count("*").alias("n"), F.sum("t").alias("t"))
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    rows = every.join(counts, "bucket", "left").agg(
        F.sort_array(F.collect_list(F.struct("bucket", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("t", F.lit(0)).alias("t")))).alias("rows"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("t"), F.lit(0)).alias("t"),
    )
    share = lambda r: r["n"] / F.col("n")
    ratio = F.transform("rows", lambda r: F.when((F.col("t") > 0) & (r["n"] > 0), F.log((r["t"] / F.col("t") + share(r)) / (2 * share(r)))).otherwise(0.0))
    return rows.select(ratio).first()[0]


def lowest_ratio(docs: DataFrame, trusted: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> float:
    """The lowest ratio of all trusted documents that pass the base rules: a threshold, if ``ratios`` didn't count them.

    How far apart ratios lie depends on how much trusted text there was to
    count, so the threshold has to be measured.  -inf without such documents.
    """
    ids = trusted.select(F.col(id_col).alias("__id")).where("__id IS NOT NULL").distinct()
    own = docs.join(F.broadcast(ids), F.col(id_col) == F.col("__id"), "left_semi")
    # Not as a filter, which Spark would apply to all documents before the join.
    lowest = judge(own, ratios, id_col, text_col).agg(F.min(F.when(~F.col("base_failed"), F.col("ratio")))).first()[0]
    return float("-inf") if lowest is None else lowest


def judge(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", min_words: int = 10, max_repeated: int = 20, min_ratio: float = 0.0) -> DataFrame:
    """One row of counts and verdicts for each row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` per cent of them in repeated windows.  ``ratio`` is the
    mean log-likelihood ratio of the text's words and word pairs, and 0 without any.
    ``kept``: passed the base rules and has a ratio of at least ``min_ratio``.
    A null text has no words and fails.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    weights = F.split(F.lit(" ".join(f"{r:.4g}" for r in ratios)), " ").cast("array<double>")  # folded to a constant
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("id", "text", words_of("text").alias("words"))
    ratios_of = F.transform("words", lambda w, i: F.get(weights, _bucket(w)) + F.get(weights, _bucket(F.get("words", i + 1), w)))
    total = F.aggregate(ratios_of, F.lit(0.0), lambda a, b: a + b)
    rows = rows.select(
        "id", F.size("words").cast("long").alias("n_words"),
        (F.char_length("text") - F.regexp_count("text", F.lit("[ \t-\r]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.coalesce(F.try_divide(total, 2 * F.size("words")), F.lit(0.0)).alias("ratio"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return rows.withColumnRenamed("id", id_col).withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio))
