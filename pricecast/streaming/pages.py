"""Continuous extraction of quote rows from newly landed report pages.

Each micro-batch extracts its pages and appends only pages not yet in the
output (anti-join on ``page_id``), so a page processed twice, within one
run or after a restart from the checkpoint, adds nothing.  Extraction is
per page, so the output does not depend on micro-batch boundaries or on
the order in which pages arrive.

Ids that follow each other share a folder of the output.  A batch looks for
its pages only in the folders of their ids, so it reads no more as the output
grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.sources.report_pages import EXTRACT_COLUMNS, report_page_extract
from pricecast.sources.tables import REPORT_PAGES, _exists

#: Ids that differ only in so many of their last bits share a folder of the output.
FOLDER_BITS = 20


def stored_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows written so far; none if no page had any."""
    schema = report_page_extract_schema(spark).add("id_range", "long")
    return spark.read.schema(schema).parquet(out)


def apply_page_batch(spark: SparkSession, pages: DataFrame, out: str, table_id: str) -> None:
    pages = pages.dropDuplicates(["page_id"])
    folder = F.shiftright("page_id", FOLDER_BITS)
    if _exists(spark, out):
        own = [r.id_range for r in pages.select(folder.alias("id_range")).distinct().collect()]
        done = stored_rows(spark, out).where(F.col("id_range").isin(own)).select("page_id").distinct()
        pages = pages.join(done, "page_id", "left_anti")
    rows = report_page_extract(pages, table_id).withColumn("id_range", folder)
    rows.write.mode("append").partitionBy("id_range").parquet(out)


def start_page_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      table_id: str = "report_grid", max_files_per_trigger: int | None = None,
                      file_glob: str = "*.parquet"):
    reader = spark.readStream.schema(REPORT_PAGES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda df, epoch: apply_page_batch(spark, df, out, table_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_page_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                    table_id: str = "report_grid", max_files_per_trigger: int | None = None,
                     file_glob: str = "*.parquet") -> DataFrame:
    start_page_stream(spark, landing, out, checkpoint, table_id, max_files_per_trigger, file_glob).awaitTermination()
    if not _exists(spark, out):
        return spark.createDataFrame([], report_page_extract_schema(spark))
    return stored_rows(spark, out).select(*EXTRACT_COLUMNS)


def report_page_extract_schema(spark: SparkSession):
    empty = spark.createDataFrame([], REPORT_PAGES)
    return report_page_extract(empty).schema

