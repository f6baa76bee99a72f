"""Prepare the documents of one folder for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
changed or not; the last returns where each one lies in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm.decontamination import mark_passages, without_passages
from pricecast.llm.mixing import repeat_documents
from pricecast.llm.queries import WORD, repeating_weights, toxicity_model
from pricecast.llm.shingle_join import near_duplicates
from pricecast.llm.storage import new_folder, written
from pricecast.llm.token_files import read_token_files, token_positions, write_token_files
from pricecast.llm.tokens import tokenizer_path
from pricecast.llm.toxicity import score
from pricecast.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity; those without text stay."""
    scored = score(docs, toxicity_model(spark, data_dir, docs), into="_toxicity")
    return scored.where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once; rows without an id stay.

    Different texts that share an id are documents of their own, and come
    after those with an id to themselves.  Of rows with equal id and text the
    smallest by all columns stays.
    """
    shared = written(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
                     .select(F.col("doc_id").alias("_shared")), "shared-ids")
    keyed = docs.withColumn("_key", F.col("doc_id").cast("long"))
    if not shared.isEmpty():
        by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.lit(1 << 62))
        keyed = keyed.join(shared, keyed["doc_id"] == shared["_shared"], "left").withColumn(
            "_key", F.when(F.col("_shared").isNotNull(), by_text).otherwise(F.col("_key"))).drop("_shared")
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"))
    ids = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("component_id").alias("first"), F.count("*").alias("n"))
    found = written(ids.where("doc_id != first OR n > 1").select(F.col("doc_id").alias("_id"), (F.col("doc_id") == F.col("first")).alias("_stays")),
                    "found-duplicates")
    same = keyed["_key"] == found["_id"]
    repeated = keyed.join(found.where("_stays"), same, "left_semi")
    once = repeated.groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("_row")).select("_row.*")
    return keyed.join(found, same, "left_anti").select(docs.columns).union(once)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that repeat benchmark items."""
    marked = mark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")),
                           into="_found")
    clean = marked.withColumn("text", without_passages(F.col("text"), F.col("_found.passages")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_found.n_hit") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
    return clean.select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their weights, none over two epochs."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return repeat_documents(docs, size, repeating_weights(docs))


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents, and where each document starts in them."""
    path = new_folder(spark, "training-tokens")
    write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    return token_positions(read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_weights),
    ("token files", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; each one's rows are written before the next reads them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
