"""File formats used to exchange and store tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format, with read and write options that round-trip data losslessly."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.name).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.name).options(**self.write_options)


PARQUET = FileFormat("parquet")

# For rows sorted by id. The Parquet v2 writer delta-encodes integers and timestamps.
SORTED_PARQUET = FileFormat(
    "parquet", write_options={"parquet.writer.version": "v2", "compression": "zstd"}
)

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# RFC 4180 CSV with a header. An unquoted empty field is null and a quoted one is an empty string.
# Spark only distinguishes them if nullValue is non-empty, so use a sentinel that no field contains.
CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        "nullValue": "\0null\0",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    write_options={**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
)
