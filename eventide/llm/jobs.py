"""The operators applied to whole tables; each job is ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import secrets
from eventide.llm.byte_bpe import decode, encode, rank_file
from eventide.llm.embeddings import near_duplicate_vectors
from eventide.llm.language import identify, train, training_bags
from eventide.llm.licenses import LicenseModel, labelled_paragraphs, license_notices
from eventide.llm.line_dedup import drop_shared_lines
from eventide.llm.mixing import mix
from eventide.llm.quality import judge, likelihood_ratios, lowest_ratio
from eventide.llm.simhash import near_duplicates
from eventide.llm.substrings import drop_repeated_passages
from eventide.sources.tables import table_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of documents: three-word shingles, at most two differing bits."""
    groups = near_duplicates(documents(spark, base_dir), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and digest of each document once lines that others hold are gone."""
    kept = drop_shared_lines(documents(spark, base_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, and those without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learnt from the labelled ones that aren't held out."""
    docs = documents(spark, base_dir)
    found = identify(docs.select("doc_id", "text"), train(training_bags(docs.where(~held_out()))))
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    ranks = rank_file(spark)
    ids = documents(spark, base_dir).select("doc_id", encode("text", ranks).alias("ids"))
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources by weights 5, 2, 1 takes of each document."""
    taken = mix(documents(spark, base_dir))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, base rules and verdict of each document; labelled good ones are the trusted set, a fifth of them to find the threshold."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    trusted = spark.read.parquet(table_path(base_dir, "labels")).where("quality = 1")
    unseen = F.pmod(F.xxhash64("doc_id", F.lit("unseen")), F.lit(5)) == 0
    ratios = likelihood_ratios(docs, trusted.where(~unseen))
    found = judge(docs, ratios, min_ratio=lowest_ratio(docs, trusted.where(unseen), ratios))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and digest of each document once passages of 50 words that earlier ones hold are gone."""
    kept = drop_repeated_passages(documents(spark, base_dir).select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label whose cosine is at least 0.93."""
    return near_duplicate_vectors(spark.read.parquet(table_path(base_dir, "embeddings")), min_cosine=0.93)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of all documents with their families."""
    return license_notices(documents(spark, base_dir), LicenseModel(labelled_paragraphs()))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strings in documents that look like credentials, and which of them are."""
    return secrets.scan(documents(spark, base_dir), secrets.train(secrets.made_up_findings(spark)), path_col="source")
