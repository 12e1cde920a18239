from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm.storage import settle

SENTENCES = {"en": "the old mill stands where the river bends and people {} walk home", "de": "die alte mühle steht wo der fluss sich biegt und {} leute gehen heim"}


def test_stages_on_odd_documents(spark, odd_docs, make_docs):
    prose = [(100 + i, f"number {i} of the notes\n" + " ".join(SENTENCES[lang].format(f"{i}x{k}") for k in range(3)), lang, f"s{i % 3}") for i, lang in enumerate(["en", "de"] * 30)]
    docs = odd_docs.union(make_docs(prose + [(500, prose[0][1], "en", "s1")]))
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = settle(stage(spark, docs, ""), name.replace(" ", "-"))
        assert docs.columns == columns
        kept.append(docs.count())
    assert kept[0] > kept[1] == kept[2] > kept[3]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert last.count() == last.where("exact").count() == kept[-1]


def test_columns_of_the_caller_stay(make_docs):
    own = {"language": "L", "n_lines": -1, "n_dropped": -2, "finish": -3, "fingerprint": -4, "size": -5}
    docs = make_docs([(i, f"note {i}\n" + " ".join(SENTENCES[lang].format(f"{i}y{k}") for k in range(3)), lang, "s") for i, lang in enumerate(["en", "de"] * 20)])
    docs = docs.withColumns({name: F.lit(value) for name, value in own.items()})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(docs.sparkSession, docs, ""), name.replace(" ", "-"))
    assert [tuple(r) for r in docs.select(*own).distinct().collect()] == [tuple(own.values())]


def test_stages_on_an_empty_table(spark, make_docs):
    docs = make_docs([])
    for _, stage in corpus_pipeline.STAGES:
        docs = settle(stage(spark, docs, ""), "empty")
    assert docs.count() == 0
