"""The CSV form of the price history, written and read with one format so that every value comes back.

Texts keep their white space, quotes, backslashes and line breaks; an empty
text is written as two quotes and a missing value as nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.sources.tables import _exists

CSV_FORMAT = {"header": True, "dateFormat": "yyyy-MM-dd", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
              "encoding": "UTF-8"}

#: What the reader makes of a quoted empty text, to tell it from a missing one; no other text reads so.
_EMPTY = "\x02empty\x03"

HISTORY_EXPORT = T.StructType([
    T.StructField("date", T.DateType()),
    *(T.StructField(c, T.StringType()) for c in ("market", "district", "variety", "grade")),
    *(T.StructField(c, T.DoubleType()) for c in ("arrivals", "min_price", "max_price", "modal")),
    *(T.StructField(c, T.StringType()) for c in ("unit", "query_market", "query_month")),
    T.StructField("query_year", T.IntegerType()),
    T.StructField("position", T.LongType()),
])


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType = HISTORY_EXPORT) -> DataFrame:
    """Rows of an exported CSV folder with fixed types; a missing folder has none.

    The header of each file must name the columns of ``schema``, and a value of the
    wrong type fails the job, so a changed export is noticed.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    # Texts may hold line breaks, so a file is read as a whole; an export has one per task that wrote it.
    rows = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, enforceSchema=False, mode="FAILFAST", emptyValue=_EMPTY).csv(path)
    return rows.select(*(F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name
                         for f in schema))
