"""From crawled documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept, acts on them and is written as
Parquet before the next one reads them, so a failed run can start again from any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.bpe import SharedCodec
from shoplake.llm.packing import pack_documents
from shoplake.llm.quality import judge_quality
from shoplake.llm.secrets import mask_secrets
from shoplake.llm.simhash import near_duplicate_groups
from shoplake.llm.storage import materialize
from shoplake.llm.toxicity import fit_toxicity
from shoplake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    return judge_quality(docs).filter("quality.kept").select(*docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half, learned from the labelled documents."""
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < 0.5)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates.

    Rows are told apart by a hash of id and text, so repeated and null ids do no harm.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    kept = (near_duplicate_groups(keyed, id_col="_row").filter("doc_id = component_id")
            .select(F.col("doc_id").alias("_row")).distinct())
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return docs.withColumn("text", mask_secrets(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of 4096.

    Workers that packed go on to other stages with the codec in memory, so it remembers few words.
    """
    return pack_documents(docs, SharedCodec(spark, remembered_words=50_000), keep_ids=True)


STAGES = [
    ("quality_rules", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("secrets", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
