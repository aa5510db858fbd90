"""Path utilities and scratch directories on the cluster's shared file system."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Characters Spark escapes in partition directory names, and its placeholder for null or empty values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(column: str, value: object) -> str:
    """Return the partition directory name that ``partitionBy(column)`` uses for ``value``."""
    text = HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
    return f"{column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", text
    )


class SharedPath:
    """A file or directory on any Hadoop-compatible file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    def read_text(self) -> str:
        return self.read_start(self.size()).decode()

    def read_start(self, n_bytes: int) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new working folder inside ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringledger-"))
        root = sc.getCheckpointDir()
    return SharedPath(spark, root).make_temporary_child(f"ringledger-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to Parquet, which survives executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
