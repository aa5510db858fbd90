"""Parsing and building dialer URLs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lower-case scheme anywhere in the text, then letters, numbers, underscores, dots and hyphens.
_HOST_PATTERN = r"https?://([\p{L}\p{N}_.-]+)"


def extract_host(url: str | Column) -> Column:
    """Extract the host from a manually entered URL, or return null if it has none."""
    return F.regexp_extract(
        F.regexp_substr(url, F.lit(_HOST_PATTERN)), _HOST_PATTERN, 1
    )


def https_url(host: str | Column, path: str, query_params: Column) -> Column:
    """Build ``https://host/path?`` plus the ``query_params`` array joined with ``&``, unescaped."""
    return F.concat(
        F.lit("https://"), host, F.lit(f"/{path}?"), F.array_join(query_params, "&")
    )


@dataclass(frozen=True)
class ExportPage:
    """A dialer's export endpoint. Query parameters are added verbatim, in this order:

    ``first_argument``, the date as ``query_date`` and ``end_date``, ``after_day``, the per-row
    parameters, and ``further_arguments``.
    """

    path: str = "report.php"
    first_argument: str = ""
    after_day: Sequence[str] = ()
    further_arguments: Sequence[str] = ()

    def url(self, host: str, day: str, row_params: str) -> Column:
        """Build the URL from three columns: a host, a date and a nullable array of parameters."""
        date_params = (
            F.concat(F.lit(f"{name}="), day) for name in ("query_date", "end_date")
        )
        leading = F.array(
            F.lit(self.first_argument), *date_params, *map(F.lit, self.after_day)
        )
        trailing = F.array(*map(F.lit, self.further_arguments))
        query_params = F.concat(leading, F.coalesce(row_params, F.array()), trailing)
        return https_url(host, self.path, query_params)
