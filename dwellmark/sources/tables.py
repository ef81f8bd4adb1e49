"""Reader for a directory of input tables, each a Parquet file or directory named ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dwellmark.schemas import INPUT_TABLES
from dwellmark.sources.streams import read_file_stream


@dataclass(frozen=True)
class TableReader:
    """Reads the tables in ``schemas.INPUT_TABLES`` from one directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream, in no particular order."""
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return read_file_stream(
            self.spark, self.path(f"{{{name}}}"), INPUT_TABLES[name]
        )
