"""Trip records as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart.schemas import FILE_MONTH, RAW_TRIP_SCHEMA, TRIP_FEED_SCHEMA
from tripmart.sources.conform import conform
from tripmart.sources.inputs import table_path


def single_file_pattern(path: str) -> str:
    """A glob matching exactly ``path``: the file stream source wants a pattern or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def raw_stream_schema() -> T.StructType:
    return T.StructType([T.StructField(FILE_MONTH, T.StringType(), True)]
                        + list(RAW_TRIP_SCHEMA.fields))


#: Files taken per micro-batch, so a large backlog is worked off in bounded batches.
FILES_PER_TRIGGER = 1000


def read_trip_stream(spark: SparkSession, path: str,
                     files_per_trigger: int | None = FILES_PER_TRIGGER,
                     source_schema: T.StructType | None = None) -> DataFrame:
    """Stream raw trip records from a folder (or a single file) of Parquet files.

    Files are read with a fixed schema (a stream cannot infer one) and each
    file is taken exactly once; the checkpoint records which were taken.  At
    most ``files_per_trigger`` files enter one micro-batch.
    """
    reader = spark.readStream.schema(source_schema or raw_stream_schema())
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(path)
    return conform(stream, RAW_TRIP_SCHEMA, keep=[FILE_MONTH])


def read_feed_stream(spark: SparkSession, path: str,
                     files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream trip records with the time of their delivery from a folder or a single file."""
    reader = spark.readStream.schema(TRIP_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def table_stream_path(root: str, name: str) -> str:
    """Stream path of one delivered table of an input folder."""
    return single_file_pattern(table_path(root, name))
