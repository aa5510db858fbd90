"""Small test tables. All sites, people and addresses are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ringledger.schemas import COUNT_COLUMNS, DURATION_COLUMNS, TABLE_SCHEMAS
from ringledger.sources.registry import LABEL_TO_COLUMN

DAY = date(2024, 1, 15)


def at(text: str | None) -> datetime | None:
    """Parse a full timestamp, or a time such as ``09:30`` on `DAY`."""
    return text and datetime.fromisoformat(text if "-" in text else f"{DAY} {text}")


def make_call(
    call_id: int, time: str | None, status: str | None = "NA", **overrides
) -> dict:
    """Build a call row, defaulting to agent a1, lead 1, site east and no write lag."""
    defaults = {"call_center": "east", "agent_id": "a1", "lead_id": 1}
    timestamps = {"call_date": at(time), "written_at": at(time or "12:00")}
    return {"call_id": call_id, "status": status, **timestamps, **defaults, **overrides}


def make_event(
    event_id: int,
    time: str | None,
    status: str | None = "NA",
    seconds=(0, 0, 0, 0, 0),
    **overrides,
) -> dict:
    """Build an agent event row, defaulting to agent a1 and site east.

    `seconds` holds the talk, wait, pause, dispo and dead durations, in that order.
    """
    defaults = {
        "call_center": "east",
        "agent_id": "a1",
        **dict(zip(DURATION_COLUMNS, seconds)),
    }
    timestamps = {"event_time": at(time), "written_at": at(time or "12:00")}
    return {
        "event_id": event_id,
        "status": status,
        **timestamps,
        **defaults,
        **overrides,
    }


def make_rows(table: str, *values: tuple) -> list[dict]:
    """Build row dicts by mapping each tuple to the leading columns of the table's schema."""
    return [dict(zip(TABLE_SCHEMAS[table].names, row)) for row in values]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to `data_dir`. Omitted tables are empty and omitted columns are null."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


_SITES = ["east", "east", "east", "East", "007", "a/b=c, 'd' 星 ", ""]
_AGENTS = [
    "a1",
    "a1",
    "A1",
    "a1  ",
    " a1",
    "á1",
    "Á1",
    "01",
    "1",
    "b2",
    "AUTODIAL",
    "",
    " ",
    None,
]
_STATUSES = [
    "SALE",
    "sale ",
    "APPT",
    "NI",
    "DROP",
    "DROP",
    "drop",
    "A",
    " A",
    "ADC",
    "X",
    "",
    None,
]
_CAMPAIGNS = ["MAIN", "MAIN", "main", "Ü&", "", None]
_FLAGS = ["Y", "y ", "N", "N", " Y", "", None]
_NAMES = [
    "Ada",
    "Ada",
    "Ada ",
    " ada",
    'Bo "B",\r\nJr.',
    "Çy 🙂",
    "x" * 255,
    "\\N",
    " ",
    "",
    None,
]
_SECONDS = [0, 0, 1, 7, 30, 299, 300, 300, 900, 1800, -5, 65535, None]
_URLS = [
    "https://a.example:8443/x",
    "see http://bü.example./p",
    "https:///x http://_b",
    "",
    None,
]


def generate_edge_case_tables(
    seed: int, n_log_rows: int = 1500
) -> dict[str, list[dict]]:
    """Generate random low-cardinality tables with many ties, near matches and conflicts."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        midnight = at("00:00") + timedelta(days=choice([-7, -1, 0, 0, 1, 1, 7, 14, 17]))
        offset = timedelta(
            seconds=300 * rng.randint(-12, 12) + choice([0, 0, 0, 1, -1, 7])
        )
        return (
            midnight + offset + timedelta(microseconds=choice([0, 0, 0, 1, -500_000]))
        )

    def generate_log(make_row) -> list[dict]:
        rows = {}
        for _ in range(n_log_rows):
            site = choice(_SITES)
            key = rng.randrange(n_log_rows // 2)
            timestamp = random_timestamp()
            lag = timedelta(
                seconds=choice([0, 2, 2, -0.5, 3600, 7200, -7200, 7201, 200_000])
            )
            overrides = {
                "call_center": site,
                "agent_id": choice(_AGENTS),
                "written_at": timestamp + lag,
            }
            event_time = None if rng.random() < 0.03 else str(timestamp)
            rows[site, key] = make_row(
                key, event_time, campaign_id=choice(_CAMPAIGNS), **overrides
            )
        with_duplicates = [
            row for row in rows.values() for _ in range(choice([1, 1, 1, 1, 2, 3]))
        ]
        return rng.sample(with_duplicates, len(with_duplicates))

    def random_call(key, time, **overrides) -> dict:
        lead_id = choice(
            [1, 1, rng.randrange(5), rng.randrange(80), rng.randrange(80), None]
        )
        duration = choice([*_SECONDS, 65534])
        return make_call(
            key,
            time,
            choice(_STATUSES),
            lead_id=lead_id,
            length_in_sec=duration,
            **overrides,
        )

    def random_event(key, time, **overrides) -> dict:
        seconds = [
            65534 if rng.random() < 0.003 else choice(_SECONDS)
            for _ in DURATION_COLUMNS
        ]
        call_id = choice([key, key, rng.randrange(20), None])
        return make_event(
            key, time, choice(_STATUSES), seconds, call_id=call_id, **overrides
        )

    def random_history_row(key: int) -> dict:
        agent = choice([*_AGENTS, *(f"n{n}" for n in range(12))])
        return {
            "id": 3 * key,
            "call_center": choice([*_SITES, None]),
            "agent_id": agent,
            "full_name": (
                choice(_NAMES)
                if agent in _AGENTS
                else choice([f"{agent}!", agent, None])
            ),
            "log_date": DAY - timedelta(days=choice([1, 7, rng.randint(-1, 60)])),
            "average_wait_sec": choice([0.0, 1.5, None]),
            "total_dialer_time": choice([0.0, 0.0, 0.25, 7.5, None]),
            **{
                column: choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 90, None])
                for column in COUNT_COLUMNS
            },
        }

    def random_rows(table: str, n_rows: int, *choices: list) -> list[dict]:
        return make_rows(table, *(tuple(map(choice, choices)) for _ in range(n_rows)))

    def random_rows_with_ids(table: str, n_rows: int, *choices: list) -> list[dict]:
        return make_rows(
            table, *((key, *map(choice, choices)) for key in range(n_rows))
        )

    history = [random_history_row(key) for key in range(1200)]
    registered_sites = enumerate(_SITES[1:])
    run_time = at("2024-01-16 01:00")
    titles = ["05-Jan-2024", "5-jan-2024", "29-FEB-2024", "29-Feb-2023", "01-Jan-0001"]
    titles += ["01-Jan-0000", "05-March-2024", "03-déc-2023", ""]
    titles += [
        "10-Oct-1582",
        "05-Jan-24",
        "05-Jan-2024\n",
        "٠٥-Jan-2024",
        "1-Abc-2024",
        "Sheet1",
    ]
    date_inputs = [
        "2024-3-1",
        "2024-02-30",
        "2024",
        "0001-01-01",
        "0001-1-2",
        "2024-01-01\n",
        "",
        None,
    ]
    headers = [
        rng.choices([*LABEL_TO_COLUMN, "PR", " ", "", None], k=size)
        for size in range(25)
    ]
    return {
        "call_log": generate_log(random_call),
        "agent_log": generate_log(random_event),
        "dialer_users": random_rows(
            "dialer_users", 50, _SITES, _AGENTS, _NAMES, ["G", "g", "", None]
        ),
        "system_statuses": random_rows(
            "system_statuses", 45, _SITES, _STATUSES, _FLAGS[:3], _FLAGS
        ),
        "campaign_statuses": random_rows(
            "campaign_statuses", 25, _SITES, _CAMPAIGNS, _STATUSES, _FLAGS, _FLAGS
        ),
        "site_registry": make_rows(
            "site_registry",
            *(
                (n, site, "192.0.2.1", choice("Yn "), choice(_URLS))
                for n, site in registered_sites
            ),
            (10, "007", "192.0.2.2", "N", _URLS[0]),
            (11, "idle", " ", "Y", _URLS[0]),
            (12, None, "192.0.2.3", "Y", _URLS[1]),
            (13, "off", None, "Y", None),
        ),
        "site_outages": make_rows(
            "site_outages",
            (1, "East", "connect", run_time, None),
            (
                2,
                "East",
                "query",
                run_time - timedelta(days=30),
                run_time + timedelta(hours=1),
            ),
            (
                3,
                "007",
                "query",
                run_time - timedelta(days=50),
                run_time + timedelta(microseconds=1),
            ),
            (4, "east", "connect", run_time - timedelta(days=9), run_time),
        ),
        "report_history": history
        + [{**row, "id": row["id"] + 1} for row in history[:60]],
        "report_tabs": random_rows_with_ids(
            "report_tabs", 150, [1, 1, 2, 3], [0, 1, 70000, -1], titles
        ),
        "sheet_headers": random_rows_with_ids(
            "sheet_headers", 80, ["Log In", "log in"], [*headers, None]
        ),
        "export_requests": random_rows_with_ids(
            "export_requests", 80, _SITES, _URLS, date_inputs, ["Agents", "", None]
        ),
    }
