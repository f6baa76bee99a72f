"""Corpus jobs over the tables of one folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricecast.llm.conversation_repair import repair_conversations
from pricecast.llm.decontamination import mark_passages
from pricecast.llm.line_dedup import without_repeated_lines
from pricecast.llm.mixing import mix_sources
from pricecast.llm.page_text import extract_main_text
from pricecast.llm.periodic_runs import collapse_runs
from pricecast.llm.secret_scan import RULES, find_secrets
from pricecast.llm.sharding import assign_shards, jump_shard
from pricecast.llm.shingle_join import near_duplicates
from pricecast.llm.storage import new_folder
from pricecast.llm.token_counts import count_tokens
from pricecast.llm.token_files import read_token_files, token_positions, write_token_files
from pricecast.llm.tokens import tokenizer_path
from pricecast.llm.toxicity import score, train
from pricecast.llm.vector_links import near_vectors
from pricecast.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repeating_weights(docs: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """A weight for each source, from ``cycle`` by the order of their names; null comes last."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the documents' sources to weights of 3, 1, 2 within 150% of all words, none over two epochs."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    mixed = mix_sources(sized, repeating_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Put every document into one of 40 shards by its id, and say where it goes if one more is added."""
    docs = _table(spark, data_dir, "documents")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into token files, then read back where each one starts and its checksum."""
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return token_positions(read_token_files(spark, path))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the credentials in every document and list where they are."""
    found = find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(r.kind) for r in RULES), F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Count every document's tokens and flag those above a context length."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc_id"), "text")
    counts = count_tokens(sized, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return counts.select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def held_out(doc_id: str = "doc_id", folds: int = 5):
    """Rows of one fold in five by the checksum of their id, never used for training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame):
    """Weights learned from the toxicity labels outside the held-out fold."""
    labels = _table(spark, data_dir, "labels").where(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return train(docs, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = _table(spark, data_dir, "documents")
    scored = score(docs.select("doc_id", "text"), toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat benchmark passages and which test items they come from."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    marked = mark_passages(docs.select("doc_id", "text"), items)
    names = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return marked.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share three quarters of their five-word runs."""
    return near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    texts = extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.9 or more and keep the first of each group."""
    found = near_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its lines stand in an earlier one too, and a checksum of the others."""
    found = without_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its periodic runs, the longest one, and a checksum of the text without repeats."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults, the cheapest repair, and a checksum of what that leaves."""
    kept = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns).withColumn("repaired_sha256", F.sha2(kept, 256)).drop("repaired")
