"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """row_key others c0 score kind pos col count words host kept spans start length token
    tile component pattern held_out a.b""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_docs(first_id: int = 9000) -> list[Doc]:
    """Build documents with null, blank, long and non-ASCII text, null IDs, and duplicate IDs and rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "É é \U0001f600 中 文\x00x",
        generate_text(-1, 60_000),
    ]
    duplicate_doc = first_id + 10, generate_text(-2, 40)
    return [
        *enumerate(texts, first_id),
        duplicate_doc,
        duplicate_doc,
        (first_id + 11, generate_text(-3, 30)),
        (first_id + 11, generate_text(-4, 35)),
        (None, generate_text(-5, 25)),
        (None, None),
    ]


def documents(
    spark: SparkSession, docs: Sequence[Doc], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame of up to three partitions. `lang` and `source` default to null."""
    metadata_columns = {
        "lang": [None] * len(docs),
        "source": [None] * len(docs),
    } | columns
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in metadata_columns.items()
        },
        **{
            name: pa.array([name] * len(docs), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(arrays)).coalesce(3)


def read_docs(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_by_id(docs: Iterable[Doc]) -> list[Doc]:
    return sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
