"""File sources and sinks around the landed tables.

The jobs read tables (``team_lines``, ``schedule_feed``, ``raw_pages``); these
functions produce those tables from files as they arrive, and write tables
out to other systems.

* ``read_delimited``: a headerless delimited text file with Spark's CSV
  reader, declared schema, malformed lines kept apart instead of failing;
* ``read_json_documents``: one JSON document per file (multi-line), with
  the file's name and modification time as document id and publish time;
* ``write_pages_by_kind``: lays landed pages out partitioned by kind, so a
  job reading one kind prunes every other partition at planning time;
* ``overwrite_jdbc``: replaces a database table's rows (truncate, then
  insert in parallel) through Spark's JDBC writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, columns, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of a headerless delimited file with text columns.

    A line with another number of fields than ``columns`` is a reject (its
    raw text kept, with the fields as far as they were read); blank lines
    are skipped by the reader.  Text is kept as
    written: no trimming, and an empty field stays ''.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] +
                          [T.StructField(CORRUPT, T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("quote", "\u0000")
        .csv(path)
    )
    # The corrupt-record column may only be used in a query that also reads
    # the data columns, so both outputs select them together.
    df = df.select(*columns, CORRUPT)
    # The reader gives an empty unquoted field as NULL; no value is NULL here
    # otherwise (the null marker never occurs), so NULL is ''.
    rows = df.filter(F.col(CORRUPT).isNull()).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
    rejects = df.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), *columns)
    return rows, rejects


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, fetched_at, payload)`` from a folder of JSON files.

    Each file is one document, read whole (``wholetext``), so a multi-line
    or truncated document stays one row; parsing is left to the jobs, which
    report what does not parse.  ``doc_id`` is a 64-bit hash of the file
    address and ``fetched_at`` its modification time.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("payload"),
    )


def write_pages_by_kind(raw: DataFrame, path: str) -> None:
    """Writes landed pages partitioned by ``kind``.

    Reading the folder back with ``spark.read.parquet`` turns a filter on
    ``kind`` into partition pruning: a job over shot charts lists and reads
    only that partition's files.  Rows are spread over writers by kind and
    page id, so one large kind is written by many tasks.
    """
    n = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    raw.repartition(n, "kind", "page_id").write.mode("errorifexists").partitionBy("kind").parquet(path)


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replaces a database table's rows, keeping its definition (truncate).

    Partitions are inserted in parallel; ``properties`` passes the driver
    class, credentials and batch size to Spark's JDBC writer.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
