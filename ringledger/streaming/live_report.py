"""The daily report, updated incrementally from the call and agent log streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from ringledger.functions.expressions import aliased_columns, sum_columns
from ringledger.operators.directory import AGENT_KEYS, AGENT_DAY_KEYS, agent_names
from ringledger.operators.logs import union_logs
from ringledger.operators.report import TOTALS, format_report, merge_login_variants
from ringledger.operators.statuses import with_flags
from ringledger.schemas import BIGINT, DATE, TEXT, build_schema
from ringledger.sinks.published import PublishedTable
from ringledger.streaming.runner import run_batches

_TOTALS_SCHEMA = build_schema(
    call_center=TEXT,
    agent_id=TEXT,
    log_date=DATE,
    spelling=TEXT,
    names=ArrayType(build_schema(full_name=TEXT)),
    batch_id=BIGINT,
    **dict.fromkeys(TOTALS, BIGINT),
)


def _merge_partial_totals(totals: DataFrame) -> DataFrame:
    latest = aliased_columns(names="max_by(names, batch_id)", batch_id="max(batch_id)")
    return totals.groupBy(*AGENT_DAY_KEYS).agg(
        *aliased_columns(spelling="min(spelling)"), *latest, *sum_columns(*TOTALS)
    )


class LiveReport:
    """Append each batch's unrounded partial totals without reading or rewriting stored data.

    Partial totals are merged per agent and day during compaction, and any remaining ones on read.
    Arbitrarily late rows therefore still update their day, and Spark holds no streaming state.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = PublishedTable(
            spark, path, _TOTALS_SCHEMA, combine=_merge_partial_totals
        )
        self.tables = [self.table]

    def start(
        self,
        call_log: DataFrame,
        agent_log: DataFrame,
        dialer_users: DataFrame,
        flags: DataFrame,
        every: str | None = None,
    ) -> StreamingQuery:
        names = aliased_columns(names="collect_list(struct(full_name))")
        names_by_agent = agent_names(dialer_users).groupBy(*AGENT_KEYS).agg(*names)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            totals = (
                with_flags(batch, flags)
                .groupBy(*AGENT_DAY_KEYS)
                .agg(*aliased_columns(**TOTALS))
            )
            enriched = merge_login_variants(totals).join(
                names_by_agent, AGENT_KEYS, "left"
            )
            self.table.append(
                enriched.selectExpr("*", f"{batch_id}L AS batch_id"), batch_id=batch_id
            )

        logs = union_logs(call_log, agent_log).filter("logged_at IS NOT NULL")
        return run_batches(logs, self.tables, write_batch, every)

    def read(self) -> DataFrame:
        return format_report(self.table.read().selectExpr("*", "inline(names)"))
