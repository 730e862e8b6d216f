"""Reading the input tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that several later steps don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table replayed as a stream, whether it is one file or a folder of part files.

    A file source takes a folder or a pattern. The pattern here matches the
    table's path alone, be it a file or a folder.
    """
    reader = spark.readStream.schema(schema or read_table(spark, tables_dir, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")
