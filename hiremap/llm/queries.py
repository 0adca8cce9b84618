"""One query per operator, each over the whole ``documents`` table of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremap.llm import exact_dedup, fingerprints, language, line_dedup, mixing, near_dedup, packing, pii, quality, search, toxicity, warc
from hiremap.llm.frames import id_bucket, read_documents
from hiremap.session import checkpoint_dir

LABEL_FOLDS, LANGUAGE_FOLDS = 5, 3
SAMPLE_PER_LABEL = 4000  # labelled texts that the toxicity model learns from, per label
SAMPLE_PER_GRADE = 2000
SAMPLE_PER_LANGUAGE = 400


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document and whether it is good enough to keep.

    Ratings come from ``labels``: 0 for poor text, 1 for good but toxic text, 2
    for good and clean text.  A document is kept if a grade above 0 is likelier
    than not.  One in five ratings is held out from learning.
    """
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    usable = id_bucket("rated_id", LABEL_FOLDS) != 0
    grade = F.col("quality") + F.col("quality") * (1 - F.col("toxic"))
    rated = labels.where("quality in (0, 1) and toxic in (0, 1)").select("doc_id", grade.alias("grade"))
    sample = toxicity.labelled_sample(docs, rated, "grade", usable, SAMPLE_PER_GRADE, quality.described, values=(0, 1, 2))
    model = quality.fit_features(sample["found"].tolist(), sample["label"].to_numpy(), n_grades=3)
    return quality.grade_texts(docs, model).withColumn("held_out", id_bucket("doc_id", LABEL_FOLDS) == 0)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Learned from a bounded sample of the labelled documents that are not held out."""
    sample = toxicity.labelled_sample(docs, labels, "toxic", id_bucket("rated_id", LABEL_FOLDS) != 0, SAMPLE_PER_LABEL, toxicity.text_terms)
    return toxicity.fit_terms(sample["found"].tolist(), sample["label"].to_numpy())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of ``labels``."""
    docs = read_documents(spark, tables_dir)
    scored = toxicity.score_texts(docs, toxicity_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return scored.select("doc_id", (id_bucket("doc_id", LABEL_FOLDS) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and of the next document."""
    return fingerprints.edited_fingerprints(read_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document piece lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_file())


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers in every document."""
    docs = read_documents(spark, tables_dir)
    return pii.find_personal_data(docs, pii.fit(pii.labelled_spans(pii.learning_texts(docs))))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.mixture(read_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, fingerprints linked at 2 differing bits or fewer."""
    groups = near_dedup.near_duplicates(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the one with the largest id stays."""
    groups = exact_dedup.exact_duplicates(read_documents(spark, tables_dir), keep_largest=True)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages of 50 words or more that an earlier document or line has, and the number of lines cut."""
    return line_dedup.drop_repeated_passages(read_documents(spark, tables_dir), count_col="removed_lines").select("doc_id", "removed_lines", "text")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ``lang`` column."""
    docs = read_documents(spark, tables_dir)
    sample = language.learning_sample(docs, id_bucket("doc_id", LANGUAGE_FOLDS) != 1, SAMPLE_PER_LANGUAGE)
    found = language.identify_languages(docs, language.fit_sample(sample))
    return found.select("doc_id", (id_bucket("doc_id", LANGUAGE_FOLDS) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best, from an index of all documents."""
    index = search.build_index(read_documents(spark, tables_dir), f"{checkpoint_dir(spark)}/index-{uuid.uuid4().hex}")
    found = search.search(spark, index, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.withColumnRenamed("query_id", "item_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: its payload, and the earlier page it repeats."""
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    captures = warc.capture_index(spark, folder)
    ids = [F.col(c).cast("bigint").alias(c) for c in ("page_id", "refers_to")]
    return captures.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1], "url_key", "captured_at")
