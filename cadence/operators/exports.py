"""Files per user in open formats that read back as they were written."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Null is an empty field and empty text is "", blanks and line breaks are kept, quotes are doubled.
OPTIONS = {
    "parquet": {},
    "json": _TIMES,
    "csv": _TIMES | {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
}


def per_user_writer(rows: DataFrame) -> DataFrameWriter:
    """A writer of one folder per ``user_id``, with one file unless the user has very many rows.

    Tasks move their own files into place, as moving those of all users at the end takes
    longer than writing them.  So the folder must be new, and is complete with its ``_SUCCESS``.
    """
    return (rows.hint("rebalance", "user_id").write.partitionBy("user_id")
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2"))


def write_per_user(rows: DataFrame, path: str, fmt: str) -> None:
    """Write one folder per ``user_id``; a user with many rows gets several files."""
    if fmt not in OPTIONS:
        raise ValueError(f"format must be one of {tuple(OPTIONS)}")
    per_user_writer(rows).options(**OPTIONS[fmt]).format(fmt).save(path)


def read_per_user(spark: SparkSession, path: str, fmt: str, schema: str) -> DataFrame:
    """The written rows with their columns in the order of ``schema`` (JSON text)."""
    wanted = StructType.fromJson(json.loads(schema))
    stored = StructType([f for f in wanted if f.name != "user_id"] + [wanted["user_id"]])
    reader = spark.read.schema(stored).options(**OPTIONS[fmt]).format(fmt)
    if fmt != "csv":
        return reader.load(path).select(*wanted.names)
    # the reader would take empty text for null, so it gets a name of its own until it is read
    blank = uuid.uuid4().hex
    rows = reader.option("emptyValue", blank).load(path)
    return rows.select(*(F.when(F.col(f.name) == blank, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == StringType() else f.name
                         for f in wanted))
