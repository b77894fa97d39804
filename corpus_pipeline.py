"""Prepare documents for language-model training.

The stages, in order: drop documents whose language cannot be told, keep one document of each
group of near-duplicates, drop documents that repeat benchmark passages, replace personal data,
and encode what is left. Every stage takes (spark, docs, tables_dir) and returns a DataFrame;
``run`` writes it as Parquet and gives the next stage what it reads back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import bpe, decontamination, language, simhash, surrogates
from mailsift.llm.queries import surrogate_key, tokenizer_file
from mailsift.session import stored, table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones taught.

    Without any labelled document nothing can be told apart, and all documents stay.
    """
    texts, languages = language.labelled_sample(docs, "text", "lang", per_language=500)
    if not texts:
        return docs
    judged = language.predict(docs, language.train(texts, languages))
    return judged.where(~F.col("lang_rejected")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first row of each near-duplicate group, whatever the rows' ids."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicate_groups(numbered, shingle=3, radius=2, id="_row")
    copies = stored(groups.where("_row <> component_id").select("_row"), "near-duplicates")
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a ten-word passage of a benchmark item."""
    return decontamination.without_benchmark_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark")), size=10)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with surrogates in place of personal data."""
    return surrogates.replace_personal_data(docs, surrogate_key(spark))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their token ids and the text these decode to."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("PII", without_personal_data),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared documents of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
