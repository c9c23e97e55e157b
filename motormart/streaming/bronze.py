"""Landing to Bronze: append every landed extract file, as text, exactly once.

Extract files arrive in a landing folder. A Structured Streaming file source
lists the folder, takes each new file once and hands it to an append-only
Parquet file sink. The source's offset log and the sink's commit log live in
the stream's checkpoint folder, so:

* a file is appended whole or not at all (a micro-batch reads whole files, and
  the sink commits a batch's output atomically in its metadata log);
* a restart, or a rerun over the same folder, never appends a consumed file
  again, and a run with no new files writes nothing;
* readers of the Bronze folder (``read_bronze`` or a downstream stream) see only
  committed batches.

Nothing is inferred, trimmed, cast or filtered: every business column is read
as text with a declared schema.

Landing files come in two forms. Parquet landing files carry the rows with
their ``file_name`` and ``landed_at``, as stamped by the transfer that landed
them. CSV extracts carry only the business columns (with a header); then
``file_name`` is the file's path and ``landed_at`` its modification time.

CSV is read by RFC 4180: a quoted field may hold commas, line breaks and doubled
quotes, and every character counts, white space and backslashes too. An empty field is NULL, a
quoted empty one is empty text. A header or row that doesn't fit the declared
columns fails the run before any row of its batch is appended, since fields that
slip into their neighbour's column would go unnoticed in a table of text.
As a line break may be part of a value, a file is read by one task, row by row;
parallelism comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.sources.schemas import RAW_COLUMNS, bronze_schema, extract_schema

DEFAULT_FILES_PER_TRIGGER = 500
COMPRESSION = "zstd"

#: How extracts are written: quotes are doubled, and an empty field is NULL while a quoted empty one is not.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    # Stands for an empty field while reading; as a control character it is no value of its own.
    "nullValue": "\x00",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def landed_files(
    spark: SparkSession,
    landing_dir: str,
    source: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    landing_format: str = "parquet",
) -> DataFrame:
    """New files of ``landing_dir`` as a stream of Bronze rows of ``source``."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
    )
    if landing_format == "parquet":
        return reader.schema(bronze_schema(source)).parquet(landing_dir)
    if landing_format == "csv":
        rows = reader.schema(extract_schema(source)).options(**CSV_OPTIONS).csv(landing_dir)
        return rows.select(
            *RAW_COLUMNS[source],
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    raise ValueError(f"unsupported landing format {landing_format!r}")


def ingest_bronze(
    spark: SparkSession,
    landing_dir: str,
    source: str,
    bronze_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    landing_format: str = "parquet",
) -> None:
    """Append every landed file not yet consumed to the Bronze table of ``source``.

    Runs until the files present at the start are consumed, then stops, so it
    can be scheduled like a batch job; the checkpoint carries progress from one
    run to the next.
    """
    query = (
        landed_files(spark, landing_dir, source, max_files_per_trigger, landing_format)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", bronze_dir)
        .option("compression", COMPRESSION)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str, source: str) -> DataFrame:
    """The committed rows of a Bronze table."""
    return spark.read.schema(bronze_schema(source)).parquet(bronze_dir)
