import random
import re
from collections import Counter

from pyspark.sql import functions as F

from eventide.llm.quality import BUCKETS, judge, likelihood_ratios, lowest_ratio

PROSE = "the river bends around an old mill and {} people walk there when evening comes over the quiet fields near home"


def brute_force(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, covered, lines, again = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered |= set(range(i, i + 5))
    for line in text.split("\n"):
        if re.search("[^\x20\x09-\x0d]", line):
            again += line in lines
            lines.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered), failed


def test_counts_equal_brute_force(spark, odd_docs, make_docs):
    texts = ["a b c d e f a b c d e x y", "a a a a a a a", "x y\nx y\n \n \nx y ", "one two three four five " * 3 + "é| <b>", PROSE.format(1)]
    docs = odd_docs.where("doc_id <> 5").union(make_docs([(100 + i, t) for i, t in enumerate(texts)]))
    want = {r.doc_id: brute_force(r.text or "") for r in docs.collect()}
    cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    rows = judge(docs, [0.0] * BUCKETS).collect()
    assert {r.doc_id: tuple(r[c] for c in cols) for r in rows} == want
    assert all(r.kept == (not r.base_failed) for r in rows)


def test_texts_unlike_the_trusted_ones_go(make_docs):
    # The other texts hold words with the same endings, in the same places.
    rng = random.Random(0)
    text = lambda change: " ".join(change(w) for w in rng.choices(PROSE.split(), k=300))
    docs = make_docs([(i, text(str)) for i in range(200)] + [(i, text(lambda w: "qu" + w)) for i in range(200, 230)])
    ratios = likelihood_ratios(docs, docs.where("doc_id < 80"))
    rows = judge(docs, ratios, min_ratio=lowest_ratio(docs, docs.where("doc_id BETWEEN 80 AND 120"), ratios) - 0.01).collect()
    assert not any(r.base_failed for r in rows)
    assert {r.doc_id for r in rows if r.kept} == set(range(200))


def test_without_trusted_or_any_texts(odd_docs, make_docs):
    assert set(likelihood_ratios(odd_docs, odd_docs.limit(0))) == {0.0}
    assert lowest_ratio(odd_docs, odd_docs.limit(0), [0.0] * BUCKETS) == float("-inf")
    empty = make_docs([])
    assert judge(empty, likelihood_ratios(empty, empty)).count() == 0


def test_every_trusted_text_counts_for_the_threshold(make_docs):
    # One of many is unlike the others: the last by the hash of its id.
    ids = make_docs([(i, "") for i in range(5500)])
    last = ids.orderBy(F.xxhash64("doc_id").desc()).first().doc_id
    docs = ids.withColumn("text", F.when(F.col("doc_id") == last, "a b c d e f g h i j k").otherwise(PROSE))
    for sign in (1, -1):
        ratios = [sign * (i % 7 - 3) / 10 for i in range(BUCKETS)]
        both = {r.ratio for r in judge(docs, ratios).select("ratio").distinct().collect()}
        assert len(both) == 2 and lowest_ratio(docs, docs, ratios) == min(both)
