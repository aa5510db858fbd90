"""Daily HyperLogLog sketches of the leads that each site dialed, mergeable over any period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from ringledger.functions.expressions import aliased_columns
from ringledger.functions.times import week_start
from ringledger.operators.logs import dated_lead_calls
from ringledger.schemas import BIGINT, DATE, TEXT, build_schema
from ringledger.sinks.published import PublishedTable

_SKETCH_SCHEMA = build_schema(
    call_center=TEXT, log_date=DATE, call_rows=BIGINT, leads=BinaryType()
)

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14


class LeadSketches:
    """A table with one sketch per site and day."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(spark, path, _SKETCH_SCHEMA)

    def update(self, call_log: DataFrame) -> None:
        """Build sketches from complete days of calls, overwriting the partitions for those days."""
        sketches = (
            dated_lead_calls(call_log)
            .groupBy("call_center", *aliased_columns(log_date="to_date(call_date)"))
            .agg(
                *aliased_columns(
                    call_rows="count(*)",
                    leads=f"hll_sketch_agg(lead_id, {_LOG2_REGISTERS})",
                )
            )
        )
        staged = self._table.stage(self._table.balanced(sketches))
        self._table.publish(staged, self._table.superseded_by(staged))

    def weeks_and_totals(self) -> DataFrame:
        """Estimate distinct leads per site and week, plus site totals with a null ``week_start``."""
        group_keys = ["call_center", "week_start"]
        return (
            self._table.read()
            .withColumn("week_start", week_start("log_date"))
            .groupingSets([group_keys, ["call_center"]], *group_keys)
            .agg(
                *aliased_columns(
                    call_rows="sum(call_rows)",
                    approx_leads="hll_sketch_estimate(hll_union_agg(leads))",
                )
            )
        )
