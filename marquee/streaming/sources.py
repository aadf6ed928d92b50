"""Streaming reads of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import SCHEMAS, input_files, table_path


def read_stream(spark: SparkSession, path: str, schema, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of ``fmt`` files arriving in the folder ``path``.

    When ``path`` names a single file rather than a folder, its folder is
    watched with a filter on the file name, so the same job runs on a landing
    folder in production and on one exported file in tests.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = input_files(spark.read.schema(schema).format(fmt).load(path))
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))
    if single_file:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The input table ``name`` of ``data_dir`` read as a stream with its declared schema."""
    return read_stream(spark, table_path(data_dir, name), SCHEMAS[name],
                       max_files_per_trigger=max_files_per_trigger)
