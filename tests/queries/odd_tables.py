"""Small input tables with every kind of data quality issue, at much higher rates than real data.

All data is synthetic, including the corrupted values. Only key constraints are guaranteed: line numbers, file IDs
and run IDs are unique, raw reports are unique by date and FIPS code, and updates sharing an ID are exact duplicates.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelmill.functions.cells import NULL_TOKENS
from panelmill.functions.dates import days_between
from panelmill.schema import FEED_HEADER, NUMERIC_COLUMNS
from panelmill.sources.inputs import INPUT_COLUMNS
from tests.support import HEADER, to_csv_text

STATES = [
    "Orvanth",
    "Kelmarra",
    "Dunvessa",
    "Tessomar",
    "Brae'Lunor",
    "Évrasca",
    *(f"State {n}" for n in range(7)),
]
EDGE_CASE_STATES = [
    "Orvanth ",
    "ORVANTH",
    "x' OR '1'='1",
    "Unknown",
    "all",
    "",
    "\U0001f30d" * 32,
    "Ａ",
    "s" * 33,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "NA",
    "Unknown",
    " padded ",
    'St. "Quote", East',
    "a\nb",
    "a\r\nb",
    "a\\",
    "é" * 64,
    "n" * 65,
]
EDGE_CASE_FIPS_CODES = [
    "1001",
    "01001.0",
    "01001 ",
    "c" * 17,
    "\U0001f30d",
    "Ａ",
    "all",
]
EDGE_CASE_NUMBERS = [None, None, 0, -1, -40, 5000, 2**31 - 1, -(2**31)]
EDGE_CASE_NUMBER_STRINGS = [
    "12.0",
    "-3.0",
    "12.5",
    "12.00",
    "1,204",
    "<5",
    " 7",
    "7\n",
    "+7",
    "-0",
    "007",
    "2147483648",
    "٣",
]
EDGE_CASE_DATE_STRINGS = [
    "2024-02-30",
    "2024-3-1",
    "03/01/2024",
    "2024-03-01 ",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
]

# Use more than 100 counties so that the daily top-k ranking excludes some.
FIPS_CODES = [f"{number:05}" for number in range(1001, 1126)] + EDGE_CASE_FIPS_CODES

TABLE_SCHEMAS = INPUT_COLUMNS | {
    "case_feed": {"line_no": "bigint"}
    | dict.fromkeys([*map(str.lower, HEADER), "country_name", "remark"], "string"),
    "events": {"event_id": "bigint", "ts": "timestamp_ntz", "user_id": "bigint"},
    "lineitem": dict.fromkeys(
        ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"], "bigint"
    )
    | {"l_shipdate": "timestamp_ntz"},
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(output_dir: Path, empty: bool = False) -> str:
    """Write each input table to ``output_dir`` as Parquet, with edge-case rows or, if ``empty``, no rows."""
    generator = EdgeCaseRows(seed=7)
    for name, columns in TABLE_SCHEMAS.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [] if empty else getattr(generator, name)()
        generator.random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseRows:
    """Edge-case row generator with one method per input table, named after that table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def raw_reports(self) -> list[dict]:
        # There are no reports in October or on 20 January, and only every third county reports before mid-February.
        days = [date(2023, 9, 30), *days_between(date(2023, 11, 27), date(2024, 3, 12))]
        reports = [
            self._report(day, fips)
            for day in days
            for fips in (FIPS_CODES if day >= date(2024, 2, 15) else FIPS_CODES[::3])
            if day != date(2024, 1, 20) and self.random.random() < 0.9
        ]
        # The only row on the latest raw date is rejected by staging.
        reports.append(self._report(date(2024, 3, 13), "c" * 17))
        return [
            row
            | {
                "state_name": row["state_name"] or "",
                "ingested_at": self._moment(row["report_date"], -1, 40),
            }
            for row in reports
        ]

    def report_updates(self) -> list[dict]:
        updates = []
        for load_id in range(1, 15):
            received_at = datetime(2024, 3, 27) + timedelta(
                hours=18 * load_id + self.random.choice([0, 0, -72, 36])
            )
            for row in self._keyed_reports(
                self.random.choice([3, 150, 500]), date(2024, 3, 11), date(2024, 3, 16)
            ):
                if load_id % 3 == 0:
                    row |= {
                        "state_name": row["state_name"] or "Orvanth",
                        "positive_total": 9,
                        "death_total": None,
                    }
                null_keys = self._sometimes(
                    {},
                    [{"report_date": None}, {"county_fips": None}],
                    1 if load_id == 5 else 0.1,
                )
                metadata = {
                    "update_id": 3 * len(updates) - 50,
                    "load_id": load_id,
                    "received_at": received_at,
                }
                updates.append(row | null_keys | metadata)
        return updates + self.random.choices(updates, k=300)

    def daily_loads(self) -> list[dict]:
        reports = self._keyed_reports(3000, date(2024, 4, 1), date(2024, 5, 31))
        loads = [
            row
            | {
                "update_id": i,
                "load_id": 1,
                "received_at": self._moment(row["report_date"], -1, 9),
            }
            for i, row in enumerate(reports)
        ]
        loads = [
            row | self._sometimes({}, [{"report_date": None}, {"county_fips": None}])
            for row in loads
        ]
        return loads + self.random.choices(loads, k=300)

    def case_feed(self) -> list[dict]:
        return [
            {header.lower(): value for header, value in self._as_text(row).items()}
            | {
                "line_no": 7 * i - 20,
                "remark": self._sometimes(None, ["r" * 20_000, *EDGE_CASE_TEXTS], 0.02),
            }
            for i, row in enumerate(
                self._keyed_reports(4000, date(2024, 3, 9), date(2024, 4, 4))
            )
        ]

    def feed_files(self) -> list[dict]:
        contents = [
            None,
            "",
            "\ufeff",
            "\n\r\n",
            to_csv_text([HEADER]),
            ",".join(HEADER),
        ]
        contents += [
            self._file(header)
            for header in (HEADER[1:], [*map(str.lower, HEADER)], ["", " REPORT_DATE"])
        ]
        contents += [
            self._file(HEADER + self.random.choice([[], ["NOTE", ""], HEADER[:2]]))
            for _ in range(20)
        ]
        return [
            {
                "file_id": 5 * i - 10,
                "file_name": "a.csv",
                "received_at": self._moment(date(2024, 4, 1), 0, 9),
            }
            | {"content": content}
            for i, content in enumerate([*contents, contents[-1]])
        ]

    def refresh_runs(self) -> list[dict]:
        execution_dates = [
            "2024-02-29",
            "2023-10-01",
            "2024-03-09",
            "2024-02-01",
            "2023-12-31",
            "2025-01-01",
            "2024-03-31",
        ]
        return [
            {
                "run_id": 2 * i,
                "execution_date": date.fromisoformat(day),
                "run_kind": "manual",
            }
            | {"requested_at": datetime(2024, 4, 1)}
            for i, day in enumerate(execution_dates)
        ]

    def events(self) -> list[dict]:
        return [
            {
                "event_id": self.random.randrange(40),
                "ts": self._sometimes(self._moment(date(2024, 1, 26), 0, 12), [None]),
                "user_id": self._sometimes(self.random.randrange(130), [None, 1], 0.3),
            }
            for _ in range(6000)
        ]

    def lineitem(self) -> list[dict]:
        return [
            {
                "l_orderkey": i // 3,
                "l_linenumber": self._sometimes(i % 3, [None]),
                "l_partkey": self._sometimes(i % 2, [None]),
                "l_suppkey": 1,
                "l_shipdate": self._sometimes(datetime(2024, 1, 1), [None]),
            }
            for i in range(200)
        ]

    def _sometimes(self, default, edge_cases: list, probability: float = 0.06):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < probability
            else default
        )

    def _moment(
        self, day: date, min_offset_days: int, max_offset_days: int
    ) -> datetime:
        return datetime.combine(day, time()) + timedelta(
            days=self.random.uniform(min_offset_days, max_offset_days)
        )

    def _report(self, day: date, fips: str) -> dict:
        county_index = FIPS_CODES.index(fips)
        total = self.random.randrange(150, 170)
        deaths = self._sometimes(
            self.random.randrange(30), [total // 2, total // 2 + 1, total, total + 1]
        )
        counts = (
            self.random.randrange(county_index // 4 + 3),
            total,
            self.random.randrange(4),
            deaths,
        )
        return {
            "report_date": day,
            "county_fips": fips,
            "county_name": self._sometimes(
                f"County {county_index % 40}", EDGE_CASE_TEXTS
            ),
            "state_name": self._sometimes(
                STATES[county_index % len(STATES)], [None, *EDGE_CASE_STATES]
            ),
            "data_source": self._sometimes(
                f"Source {county_index % 3}", EDGE_CASE_TEXTS
            ),
        } | {
            name: self._sometimes(value, EDGE_CASE_NUMBERS)
            for name, value in zip(NUMERIC_COLUMNS, counts)
        }

    def _keyed_reports(
        self, count: int, start_date: date, end_date: date
    ) -> list[dict]:
        """Generate reports with duplicate keys: about a third share one hot key, and a few correct earlier months."""
        days = days_between(start_date, end_date)
        keys = (
            (
                self._sometimes(
                    self.random.choice(days), [date(2024, 1, 31), date(2024, 2, 29)]
                ),
                fips,
            )
            for fips in self.random.choices(FIPS_CODES, k=count)
        )
        return [
            self._report(*self._sometimes(key, [(start_date, FIPS_CODES[0])], 1 / 3))
            for key in keys
        ]

    def _as_text(self, report: dict) -> dict[str, str | None]:
        def generate_field(column: str) -> str | None:
            edge_cases = (
                EDGE_CASE_DATE_STRINGS
                if column == "report_date"
                else EDGE_CASE_NUMBER_STRINGS if column in NUMERIC_COLUMNS else ["nan"]
            )
            return self._sometimes(
                None if report[column] is None else str(report[column]),
                [*edge_cases, *NULL_TOKENS],
            )

        return {
            header: generate_field(column) for header, column in FEED_HEADER.items()
        }

    def _file(self, column_names: list[str]) -> str:
        header = self.random.sample(column_names, len(column_names))
        records = [header]
        for report in self._keyed_reports(
            self.random.choice([1, 30, 200]), date(2024, 3, 30), date(2024, 4, 2)
        ):
            fields = self._as_text(report)
            record = [fields.pop(name, "extra") for name in header]
            records.append(
                self._sometimes(
                    record, [[], [""], record[:4], record[:-1], [*record, "surplus"]]
                )
            )
        text = to_csv_text(records, self.random.choice(["\n", "\r\n"]))
        return self.random.choice(
            ["", "", "\ufeff", "\n", "\ufeff\r\n"]
        ) + self._sometimes(text, [text.rstrip()], 0.3)
