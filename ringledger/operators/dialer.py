"""The five tables of a dialer database, covering any number of sites."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.days import DayRange
from ringledger.operators.statuses import flags_by_status

# Columns that the daily report requires from each source table.
REPORT_INPUTS = {
    "agent_log": (
        "agent_id",
        "event_time",
        "status",
        "talk_sec",
        "wait_sec",
        "pause_sec",
        "dispo_sec",
        "dead_sec",
    ),
    "call_log": ("agent_id", "call_date", "status"),
    "dialer_users": ("agent_id", "full_name"),
    "system_statuses": ("status", "human_answered", "sale"),
    "campaign_statuses": ("status", "sale"),
}


@dataclass(frozen=True)
class Dialer:
    """Dialer source tables. Each has ``call_center``, which is in every join and grouping key."""

    agent_log: DataFrame
    call_log: DataFrame
    dialer_users: DataFrame
    system_statuses: DataFrame
    campaign_statuses: DataFrame

    @cached_property
    def flags(self) -> DataFrame:
        """Lookup table of flags per site and status code."""
        return flags_by_status(self.system_statuses, self.campaign_statuses)

    def on(self, days: DayRange) -> "Dialer":
        """Filter both logs to the given date range."""
        return replace(
            self,
            agent_log=self.agent_log.filter(days.condition("event_time")),
            call_log=self.call_log.filter(days.condition("call_date")),
        )

    def at(self, sites: Collection[str | None]) -> "Dialer":
        """Filter the logs and agent directory to the given sites, allowing predicate pushdown."""
        site_filter = F.col("call_center").isin(
            sorted({site for site in sites if site is not None})
        )
        return replace(
            self,
            agent_log=self.agent_log.filter(site_filter),
            call_log=self.call_log.filter(site_filter),
            dialer_users=self.dialer_users.filter(site_filter),
        )
