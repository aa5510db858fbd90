"""Joins between potentially skewed data and a lookup table with few rows per key.

Spark broadcasts the table if it is below ``spark.sql.autoBroadcastJoinThreshold``. The lookups
leave that decision to Spark and handle skew in the shuffle join used for larger tables.
"""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.files import SharedPath

MAX_BROADCAST_BYTES = 8 * 2**20

# Keys with at least this share of the rows are salted, so there are at most 100 of them.
_HOT_KEY_SHARE = 0.01


def broadcast_if_small(table: DataFrame, *sources: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files of ``table``, or of its ``sources``, are small.

    The table must have no more rows than those inputs. Without input files, its size is unknown
    and no hint is added.
    """
    return F.broadcast(table) if _fits_broadcast_limit(sources or [table]) else table


def _fits_broadcast_limit(sources: Sequence[DataFrame]) -> bool:
    files = [source.inputFiles() for source in sources]
    spark = sources[0].sparkSession
    sizes = (SharedPath(spark, unquote(uri)).size() for uris in files for uri in uris)
    return all(files) and all(
        total <= MAX_BROADCAST_BYTES for total in accumulate(sizes)
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join whose skewed partitions adaptive execution can split.

    Spark splits them only if both sides come straight from a shuffle and nothing downstream reuses
    the partitioning. Aggregating the table by the join keys just before the join prevents that, as
    does grouping the result by them. Adding the keys' hash as a join key avoids both problems.
    """
    return _join_on_salted_keys(rows, "0", table, "0", keys, how)


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "0",
) -> DataFrame:
    """Perform a `lookup` on raw logs, broadcasting the table or salting the hot keys.

    The table is broadcast if its input files are small; it must have no more rows than they do.
    Otherwise a pass over the key columns finds the hot keys. Their rows are salted by input
    partition and the ``row_id`` column, and the matching table rows are replicated for each salt.
    """
    if _fits_broadcast_limit([table]):
        return rows.join(F.broadcast(table), list(keys), how)
    sketch = rows.selectExpr(f"{_key_hash_expr(keys)} AS key").freqItems(
        ["key"], _HOT_KEY_SHARE
    )
    hot_hashes = sketch.first()[0]
    if not hot_hashes:
        return lookup(rows, table, keys, how)
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = f"{_key_hash_expr(keys)} IN ({', '.join(map(str, hot_hashes))})"
    row_salt = (
        f"IF({is_hot}, pmod(hash({row_id}, spark_partition_id()), {num_salts}), 0)"
    )
    table_salt = f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))"
    return _join_on_salted_keys(rows, row_salt, table, table_salt, keys, how)


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _join_on_salted_keys(
    rows: DataFrame,
    row_salt: str,
    table: DataFrame,
    table_salt: str,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    left = rows.selectExpr(
        "*", f"{_key_hash_expr(keys)} AS _hash", f"{row_salt} AS _salt"
    )
    right = table.selectExpr(
        "*", f"{_key_hash_expr(keys)} AS _hash", f"{table_salt} AS _salt"
    )
    return left.join(right, ["_hash", "_salt", *keys], how).drop("_hash", "_salt")
