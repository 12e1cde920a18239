import base64
import os
import random

import tiktoken
from pyspark.sql import functions as F

from eventide.llm.byte_bpe import SPLIT, Vocabulary, decode, encode, encode_texts, rank_file


def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    return raw, tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_usual_encoder():
    raw, usual = reference()
    rng = random.Random(0)
    letters = "aaabbcdeth  \n\t's1290éß漢🙂-=!\x00\x85\x1c²"
    texts = ["".join(rng.choice(letters[:-6] if i % 2 else letters) for _ in range(rng.randrange(200))) for i in range(500)]
    texts += ["a" * 3000, "ab" * 2000, " " * 999, "", "<|endoftext|>", "the" * 500, "It's we'll THEY'RE"]
    assert [x.tolist() for x in encode_texts(texts, Vocabulary(raw))] == usual.encode_ordinary_batch(texts)


def test_round_trip_in_spark(spark, odd_docs, make_docs):
    ranks = rank_file(spark)
    rows = odd_docs.withColumn("ids", encode("text", ranks)).withColumn("back", decode("ids", ranks).cast("string"))
    assert rows.where(~F.col("back").eqNullSafe(F.coalesce("text", F.lit("")))).count() == 0
    assert {r.doc_id: len(r.ids) for r in rows.where("doc_id in (1, 2)").collect()} == {1: 0, 2: 0}
    assert make_docs([]).withColumn("ids", encode("text", ranks)).count() == 0
