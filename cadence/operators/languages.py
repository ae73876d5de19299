"""One spelling per language, and missing languages filled from file extensions.

Both dictionaries are learnt from the heartbeats themselves: a language is called by its
most frequent spelling, and an extension stands for the language most of its files have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.sources.heartbeats import CLEAN_HEARTBEATS_SQL


def file_extension(entity: Column) -> Column:
    """Lower-case text after the last dot of the last path part; null if there is none."""
    name = F.substring_index(entity, "/", -1)
    return F.when(name.contains("."), F.nullif(F.lower(F.substring_index(name, ".", -1)), F.lit("")))


def most_frequent(counted: DataFrame, key: str, value: str) -> DataFrame:
    """Each key's value with the highest ``n``; of equals the first in code point order."""
    return counted.groupBy(key).agg(F.min(F.struct(-F.col("n"), F.col(value).alias("v"))).getField("v").alias(value))


def repair_languages(h: DataFrame) -> DataFrame:
    """``h`` with repaired ``language`` and ``filled``: it was missing and now is not.

    Spellings that differ in case or outer blanks are one language.  Null, empty and blank
    ones are missing; they are filled for rows of type ``file`` only.
    """
    spelling = F.nullif(F.trim("language"), F.lit(""))
    rows = h.withColumn("_spelling", spelling).withColumn("_folded", F.lower("_spelling")).withColumn(
        "_extension", F.when(F.col("type") == "file", file_extension(F.col("entity"))))
    spellings = rows.where("_folded is not null").groupBy("_folded", F.col("_spelling").alias("_name")).agg(F.count("*").alias("n"))
    names = most_frequent(spellings, "_folded", "_name")
    # counted before they meet the names, so a language with many rows is a few of them
    pairs = rows.where("_extension is not null and _folded is not null").groupBy("_extension", "_folded").agg(F.count("*").alias("n"))
    extensions = most_frequent(pairs.join(names, "_folded").withColumnRenamed("_name", "_of_extension"), "_extension", "_of_extension")
    repaired = rows.join(names, "_folded", "left").join(extensions, "_extension", "left")
    filled = F.col("_folded").isNull() & F.col("_of_extension").isNotNull()
    return repaired.select(*(c for c in h.columns if c != "language"),
                           F.coalesce("_name", F.when(filled, F.col("_of_extension"))).alias("language"), filled.alias("filled"))


# DuckDB statement of the repaired languages over the heartbeats table.
REPAIR_LANGUAGES_SQL = f"""
WITH h AS ({CLEAN_HEARTBEATS_SQL}),
r AS (SELECT *, nullif(trim(language, ' '), '') AS spelling, list_extract(string_split(entity, '/'), -1) AS file FROM h),
e AS (SELECT *, CASE WHEN type = 'file' AND contains(file, '.') THEN nullif(lower(list_extract(string_split(file, '.'), -1)), '') END AS ext FROM r),
names AS (SELECT folded, spelling AS name FROM (
  SELECT lower(spelling) AS folded, spelling, row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS k
  FROM e WHERE spelling IS NOT NULL GROUP BY 1, 2) WHERE k = 1),
exts AS (SELECT ext, name FROM (
  SELECT ext, name, row_number() OVER (PARTITION BY ext ORDER BY count(*) DESC, name) AS k
  FROM e JOIN names ON lower(spelling) = folded WHERE ext IS NOT NULL GROUP BY 1, 2) WHERE k = 1)
SELECT heartbeat_id, user_id, coalesce(names.name, CASE WHEN spelling IS NULL THEN exts.name END) AS language,
       spelling IS NULL AND exts.name IS NOT NULL AS filled
FROM e LEFT JOIN names ON lower(spelling) = folded LEFT JOIN exts USING (ext)
"""
