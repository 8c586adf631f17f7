"""Prepare a document corpus for training, from raw documents to packed token sequences.

Each stage takes the documents that the one before has kept; all but the last
return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.language import UNDETERMINED, identify_language, learn_languages
from auditlake.llm.mixing import mix_sources
from auditlake.llm.packing import pack_documents, tokenizer_file
from auditlake.llm.personal_data import learn_tagger, mask_personal_data
from auditlake.llm.simhash import drop_near_duplicates
from auditlake.session import scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose language can be told; a missing label is filled in.

    Texts that are null or hold no letter go.  Where no document names a
    language there is nothing to learn from, and every text with a letter stays.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", identify_language(F.col("text"), model)["lang"])
    return (found.filter(F.col("_found") != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "_found")).drop("_found"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each near-duplicate group: three-word shingles, at most three differing bits."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def mask_people(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents with personal data replaced by its kind in brackets."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text"), learn_tagger()))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights.

    The document at a source's cut is taken whole if the mix takes at least half of it.
    """
    mixed = mix_sources(docs)
    copies = F.coalesce(F.round(F.col("mix_taken") / F.nullif(F.col("mix_size"), F.lit(0))), F.lit(0)).cast("int")
    return (mixed.withColumn("_copies", copies).filter(F.col("_copies") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The token ids of all documents, packed into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_people),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents below ``location``; each result is written and read again."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, location).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
