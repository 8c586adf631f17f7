"""Corpus jobs: each applies one operator to a whole table below ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm import personal_data, secrets, warc
from auditlake.llm.alignment import align_tokenizers
from auditlake.llm.language import identify_language, learn_languages
from auditlake.llm.licences import known_licences, match_licences
from auditlake.llm.mixing import mix_sources
from auditlake.llm.nearest import nearest_neighbours
from auditlake.llm.packing import pack_documents, tokenizer_file
from auditlake.llm.sharding import shuffle_into_shards
from auditlake.llm.simhash import near_duplicates
from auditlake.llm.spans import digest_columns
from auditlake.llm.top_products import top_inner_products
from auditlake.session import scratch_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, location, "documents"), tokenizer_file(), keep_ids=False)


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn."""
    mixed = mix_sources(_table(spark, location, "documents"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), F.col("mix_taken").alias("taken"))


def shard_assignment(spark: SparkSession, location: str) -> DataFrame:
    """Shard and slot of every document in a uniform shuffle over 40 shards of equal row count."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, location, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(docs, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors by Euclidean distance for every hundredth vector."""
    return nearest_neighbours(_table(spark, location, "embeddings"), F.col("id") % 100 == 0)


def top_product_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every fiftieth vector."""
    return top_inner_products(_table(spark, location, "embeddings"), F.col("id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate component it belongs to."""
    found = near_duplicates(_table(spark, location, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fifth."""
    docs = _table(spark, location, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.words")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Secrets in every document, each distinct text scanned once."""
    docs = _table(spark, location, "documents").select(F.col("doc_id"), F.lit(0).alias("version"), "text")
    found = secrets.scan_versions(docs, scratch_path(spark, "secret-ledger"), path_col="doc_id")
    return found.select("doc_id", *[c.alias(n) for n, c in digest_columns(F.col("spans"), secrets.KINDS).items()])


def document_personal_data(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document."""
    docs = _table(spark, location, "documents")
    found = docs.select("doc_id", personal_data.find_personal_data(
        F.col("text"), personal_data.learn_tagger()).alias("found"))
    return found.select("doc_id", *[c.alias(n) for n, c in digest_columns(F.col("found"), personal_data.KINDS).items()])


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Which documents are a known licence text as a whole, with every document's canonical digest."""
    docs = _table(spark, location, "documents").select("doc_id", "text")
    return match_licences(docs, known_licences(spark)).select("doc_id", "licence_digest", "licence")


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in the corpus."""
    return align_tokenizers(_table(spark, location, "documents"), tokenizer_file(),
                            tokenizer_file(name="piece_bpe_32k.model"), keep_groups=False).documents


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Every web page as it comes back from an archive that stores equal payloads once."""
    path = scratch_path(spark, "web-archive")
    pages = _table(spark, location, "pages")
    warc.write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    return warc.read_archive(spark, path).select(
        warc.named_page("WARC-Record-ID").cast(id_type).alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        F.nullif(warc.named_page("WARC-Refers-To"), F.lit("")).cast(id_type).alias("refers_to"))
