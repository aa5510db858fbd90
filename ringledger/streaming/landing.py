"""Exactly-once ingestion of streamed calls into a central landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.times import is_late_arrival
from ringledger.operators.logs import CALL_KEYS
from ringledger.schemas import BOOLEAN, CALL_LOG, DATE, extend_schema
from ringledger.streaming.buckets import DeduplicationStore
from ringledger.streaming.runner import run_batches

_LANDING_SCHEMA = extend_schema(CALL_LOG, log_date=DATE, is_late=BOOLEAN)


class CallLanding:
    """Store one row per call, partitioned by date.

    ``is_late`` flags the calls that missed their nightly run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = DeduplicationStore(spark, path, _LANDING_SCHEMA, CALL_KEYS)
        self.tables = [self.table]

    def start(self, call_log: DataFrame, every: str | None = None) -> StreamingQuery:
        calls = call_log.withColumns(
            {
                "log_date": F.to_date("call_date"),
                "is_late": is_late_arrival("call_date"),
            }
        )
        return run_batches(calls, self.tables, self._store, every)

    def read(self) -> DataFrame:
        return self.table.read().select(*_LANDING_SCHEMA.names)

    def _store(self, calls: DataFrame, batch_id: int) -> None:
        self.table.append_unseen(calls, batch_id)
