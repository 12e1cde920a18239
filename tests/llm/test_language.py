import random

import pytest
from pyspark.sql import functions as F

from eventide.llm.language import identify, letters_of, train, training_bags

SOUNDS = {"aa": "ka to mi ra so ne".split(), "bb": "sch ung ver ber ich tz".split(), "cc": "eau ille tre oux que ent".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(make_docs):
    rng = random.Random(0)
    docs = make_docs([(i, sentence(rng, lang, 30), lang) for i, lang in enumerate(list(SOUNDS) * 40)])
    return train(training_bags(docs))


def test_held_out_accuracy_and_scores(model, make_docs):
    rng = random.Random(1)
    docs = make_docs([(i, sentence(rng, lang, 1 + i % 20), lang) for i, lang in enumerate(list(SOUNDS) * 40)])
    rows = identify(docs.drop("language"), model).select("lang", "language.*").toDF("want", "lang", "score", "accepted").collect()
    assert sum(r.want == r.lang for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.accepted for r in rows) >= 0.95 * len(rows)


def test_copies_train_once(make_docs):
    docs = make_docs([(i, "ka to mi", "aa") for i in range(300)] + [(300 + i, f"ra so {'ne' * (i + 1)}", "aa") for i in range(20)] + [(400, "ka to mi", "bb")])
    assert [lang for lang, _ in training_bags(docs, per_language=100)] == ["aa"] * 21 + ["bb"]


def test_only_letters_and_their_marks_count(model):
    assert [letters_of(t) for t in ("½ ²³ ①② 7_", "\u0301", None)] == [b""] * 3
    assert letters_of("हिन्दी, की 2") == " हिन्दी की ".encode()
    assert model.predict("²③ ½")[0] == "und"


def test_odd_rows(model, odd_docs, make_docs):
    rows = identify(odd_docs, model)
    assert rows.columns == odd_docs.columns
    found = {r.doc_id: r.language for r in rows.collect()}
    assert all(tuple(found[i]) == ("und", 0.0, False) for i in (1, 2, 3, 8))
    assert found[7].lang in SOUNDS
    assert identify(make_docs([]), model).count() == 0


def test_without_labels_nothing_is_accepted(odd_docs, make_docs):
    for docs in (odd_docs, make_docs([])):
        rows = identify(odd_docs, train(training_bags(docs)))
        assert rows.where(F.col("language.lang") != "und").count() == 0
    assert identify(odd_docs, train([("aa", [])])).where("language.accepted").count() == 0
