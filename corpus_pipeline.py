"""From raw documents to token ids of a mixed training corpus, stage by stage.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame``; its result is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.byte_bpe import decode, encode, rank_file
from eventide.llm.jobs import documents, held_out
from eventide.llm.language import identify, train, training_bags
from eventide.llm.line_dedup import drop_shared_lines
from eventide.llm.mixing import mixed_documents
from eventide.llm.simhash import one_per_group
from eventide.llm.storage import settle


def _alone(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns packed, so that they clash with none that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _as_before(result: DataFrame, docs: DataFrame) -> DataFrame:
    return result.select(*[c if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is identified; texts without letters and those the model rejects go."""
    model = train(training_bags(docs.where(~held_out())))
    return _as_before(identify(_alone(docs), model).where("language.accepted"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line that several hold left only in the first of them."""
    return _as_before(drop_shared_lines(_alone(docs)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by two bits or fewer."""
    return one_per_group(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources in its order; a document taken twice has two rows."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row's id, source and token ids, and whether they decode to its text."""
    ranks = rank_file(spark)
    coded = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"), encode("text", ranks).alias("ids"))
    exact = decode("ids", ranks).cast("string") == F.col("text")
    return coded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages applied to the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
