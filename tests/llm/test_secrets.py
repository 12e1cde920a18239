import pytest
from pyspark.sql import functions as F

from eventide.llm.secrets import made_up_findings, scan, train

# All keys below are made up for the test.
KEY = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


@pytest.fixture(scope="module")
def model(spark):
    return train(made_up_findings(spark).where("pmod(hash(candidate), 5) <> 0"))


def test_held_out_accuracy(spark, model):
    held = made_up_findings(spark).where("pmod(hash(candidate), 5) = 0")
    docs = held.select(F.monotonically_increasing_id().alias("doc_id"), F.concat_ws("", "before", "candidate", F.lit(" "), "after").alias("text"), "path", "label")
    rows = scan(docs, model, path_col="path").groupBy("doc_id").agg(F.max("is_secret").alias("found")).join(docs, "doc_id")
    right, every = rows.agg(F.avg((F.col("found").cast("double") == F.col("label")).cast("double")), F.count("*")).first()
    assert every > 500 and right > 0.95


def test_findings_in_texts(model, make_docs):
    docs = make_docs([
        (1, f'the settings have token = "{KEY}" in them'), (2, f"fixed in commit {KEY} last week"), (3, 'api_key = "your_api_key_here_123"'),
        (4, "card 4087123412341234 was used"), (5, "nothing to see"),
    ])
    rows = {r.doc_id: r for r in scan(docs, model).collect()}
    assert {i: r.is_secret for i, r in rows.items()} == {1: True, 2: False, 3: False, 4: False}
    assert rows[1].redacted == "9f86... 40" and rows[1].word == 5


def test_each_string_of_a_word_is_judged_by_its_own_name(model, make_docs):
    other = KEY[::-1]
    docs = make_docs([
        (1, f"https://example.com/api/v1/orders?token={KEY}"), (2, f'{{"commit":"{other}","token":"{KEY}"}}'),
        (3, f'{{"token":"{KEY}","commit":"{other}"}}'), (4, f'tokens=["{KEY}","{other}"]'), (5, f'{{"id":7,"api_key":"{KEY}"}},' * 3000),
    ])
    rows = scan(docs, model).orderBy("doc_id", "word", "place").collect()
    found = {i: [r.is_secret for r in rows if r.doc_id == i] for i in range(1, 6)}
    assert found == {1: [False, True], 2: [False, True], 3: [True, False], 4: [True, True], 5: [True] * 3000}
    assert [r.place for r in rows if r.doc_id == 5] == list(range(3000))


def test_credentials_of_any_length(model, make_docs):
    letters = "qwmznxbvhgkdlsapeirutyqmznbvcxlk"
    docs = make_docs([
        (1, 'password = "hunter2secret"'), (2, "see postgres://admin:S3cr3tPassw0rd@db.host for it"), (3, f"token: {letters}"), (4, '{"user":"ann","password":"k9Fz2w","port":5}'),
        (5, "password = changeme"), (6, "she forgot her password and left"), (7, "pwd=Xk29vT;secret=pL0qZ8r"), (8, "the meeting is at 10:30@home"),
    ])
    rows = scan(docs, model).where("named").collect()
    assert {i: [r.is_secret for r in rows if r.doc_id == i] for i in range(1, 9)} == {1: [True], 2: [True], 3: [True], 4: [True], 5: [False], 6: [], 7: [True, True], 8: []}


def test_odd_rows(model, odd_docs, make_docs):
    assert scan(odd_docs, model).count() == 0
    assert scan(make_docs([]), model).count() == 0
    assert scan(make_docs([(1, f"secret: {KEY}"), (1, f"secret: {KEY}"), (None, f"secret: {KEY}")]), model).where("is_secret").count() == 3
