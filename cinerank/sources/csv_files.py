"""The original movies and ratings CSV files as raw catalogue and rating lines.

Files are UTF-8 with a header, comma-separated, with doubled quotes inside quoted fields,
which may span lines. A record may have too few fields (the missing ones are null, an empty
one is an empty string) or more than needed (ignored). ``line_no`` is the record's position
in its source, from 1; the files of a folder follow one another by name. The result feeds the
same loaders as the line tables.

Files without line breaks inside fields are split among tasks. Only where a line has an odd
number of quotes, so that a field may go on in the next one, each file is read as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.sources.storage import stored

MOVIE_FIELDS = ("movie_id", "title", "genres")
RATING_FIELDS = ("user_id", "movie_id", "rating", "rated_at")
OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}

_FILLER = "\x01"


def read_records(spark: SparkSession, path: str, fields: tuple[str, ...]) -> DataFrame:
    """(line_no, *fields) for each record of the CSV file or folder at ``path``.

    Spark reads an empty and a missing field alike. Records whose number of fields is not
    the expected one are therefore parsed again with filler fields behind them: a filler
    in a field's place shows that the field is missing.
    """
    schema = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, "_record")])
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    reader = spark.read.schema(schema).options(**OPTIONS, header="true", multiLine=broken, enforceSchema="true", columnNameOfCorruptRecord="_record")
    # Written in full first: a scan that reads only some columns would not see which records are odd.
    located = reader.csv(path).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                                      F.monotonically_increasing_id().alias("_place"))
    read = stored(located, "csv-records")

    filled = F.concat(F.regexp_replace("_record", r"[\r\n]+$", ""), F.lit(f",{_FILLER}" * len(fields)))
    wide = ", ".join(f"f{i} string" for i in range(len(fields)))
    again = F.from_csv(filled, wide, OPTIONS | {"mode": "PERMISSIVE"})
    columns = []
    for i, name in enumerate(fields):
        field = again[f"f{i}"]
        odd = F.when(field == _FILLER, F.lit(None)).otherwise(F.coalesce(field, F.lit("")))
        columns.append(F.when(F.col("_record").isNull(), F.coalesce(name, F.lit(""))).otherwise(odd).alias(name))

    # One task reads a block of a file from start to end; the records of earlier blocks come before.
    blocks = read.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("n"), F.min("_place").alias("_first"))
    earlier = F.sum("n").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("_file", "_start", "_first", F.coalesce(earlier, F.lit(0)).alias("_before"))
    numbered = read.join(starts, ["_file", "_start"])
    return numbered.select((F.col("_place") - F.col("_first") + F.col("_before") + 1).alias("line_no"), *columns)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalogue lines of a movies file, for :mod:`cinerank.sources.catalog`."""
    return read_records(spark, path, MOVIE_FIELDS)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw rating lines of a ratings file, for :mod:`cinerank.sources.ratings`."""
    return read_records(spark, path, RATING_FIELDS)
