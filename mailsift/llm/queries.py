"""One function per operator: applies it to its whole table in a folder of Parquet tables."""

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import bpe, decontamination, language, licenses, neighbours, sentence_pieces, sharding, simhash, surrogates, token_shards, warc
from mailsift.session import scratch_path, table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str) -> str:
    """Location of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates follow from: the session's ``spark.mailsift.surrogateKey``.

    Without that setting surrogates are good for this run only.
    """
    return spark.conf.get("spark.mailsift.surrogateKey", None) or secrets.token_hex(32)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of the text they decode to."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return _digests(coded, ",")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same for SentencePiece ids, with an end id after each document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _digests(sentence_pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model")), " ")


def _digests(coded: DataFrame, separator: str) -> DataFrame:
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), separator), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen one document in five.

    The fifth is chosen by a checksum of the document id, so accuracy measured on it is honest.
    """
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.fit(docs.where(~F.col("held_out")))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most two bits apart."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle=3, radius=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word passages of benchmark items, and which items."""
    found = decontamination.overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), size=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), surrogate_key(spark))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together as far as they fit."""
    placed = sharding.balanced_shards(_table(spark, tables_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all pages say about each page, read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path)
    read = warc.read_archives(spark, path, payloads=False)
    return read.select(F.col("id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def token_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read back from the shard files."""
    path = scratch_path(spark, "token-shards")
    token_shards.write_shards(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_shards.read_shards(spark, path, ids=False).drop("ids")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched exactly."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences whose whole text or notice every document holds."""
    return licenses.scan(_table(spark, tables_dir, "documents"), licenses.known_licenses(spark))
