"""Generate small source tables with frequent edge cases and skewed keys (each hot key gets a third of the rows).

All names, numbers and addresses are synthetic.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tests.support import LOOKUP_ROWS, write_tables

# This week spans a month boundary and the start of European daylight saving time.
FIRST_DAY = datetime(2025, 3, 27)
DAYS = 7

EMPLOYEES = [f"NV{number}" for number in range(1, 13)]
EXTENSIONS = [f"EXT{number}" for number in range(1, 12)]
NAMES = [
    "Lỡm Vân",
    "Lỡm Vân Bưỡn",
    "LỠM VÂN",
    " Trẹm Hoẽ ",
    "TrẹmHoẽ",
    "Vân Bưỡn Dỉm",
    "Hoẽ",
    "Khẵn Văn A",
    "",
    None,
]
DURATIONS = [
    "0",
    "7200",
    "7201",
    "90000",
    "-5",
    "-0",
    "60.0",
    "6e1",
    " 45\t",
    "+7",
    ".5e1",
    "1.5",
    "NaN",
    "60d",
    "1e9",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-28 24:00:00",
    "2025-03-28T10:00:00",
    "28/03/2025 10:00",
    "2025-03-28",
    "",
    None,
]
PII_SAMPLES = [
    "ai@thu.example",
    "0312 000 111",
    "+84-31-200-0111",
    "000123456789",
    "4111 1111 1111 1111",
    "4111111111111112",
    "192.0.2.7",
    "０３１２０００１１１",
]
NOTES = [row[0] for row in LOOKUP_ROWS["outcome_map"]] + [
    "Chuyển tiếp",
    "che phi cao",
    "NA",
    'a "b",\nc\\',
    " ",
    "",
    None,
]


class MessyTableGenerator:
    """Generate reproducible source tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def write(self, spark: SparkSession, output_dir: Path) -> str:
        """Write all tables to the output directory and return its path."""
        tables = {
            **LOOKUP_ROWS,
            "agent_crosswalk": [
                *LOOKUP_ROWS["agent_crosswalk"],
                ("EXT6", "NV6", "Khớp"),
                (" ", "NV7", None),
            ],
            "call_log": [self._call(row_id) for row_id in self._serials(900)],
            "agent_states": [self._state(row_id) for row_id in self._serials(700)],
            "clock_punches": [self._punch() for _ in range(400)],
            "roster": [
                row for row in self._roster() for _ in range(self.pick(1, 1, 2))
            ],
            "time_requests": [self._request() for _ in range(150)],
            "switchboard_totals": 2
            * [
                (1, date(2025, 3, 20 + n), "TS-BH", self.pick(0, 30, 40))
                for n in range(10)
            ],
            "staff": [self._employee(employee_id) for employee_id in EMPLOYEES[:-1]],
            "text_lines": [
                (row_id, self._file_name(), self._text())
                for row_id in self._serials(150)
            ],
            "documents": [(doc_id, self._text()) for doc_id in range(60)],
            "site_punches": [
                (row_id, self.pick(1, 2), *self._punch())
                for row_id in self._serials(400)
            ],
            "pay_rates": [self._pay_rate(row_id) for row_id in self._serials(30)],
            "public_holidays": [(date(2025, 3, 30), "a"), (date(2025, 3, 30), None)],
        }
        return write_tables(spark, output_dir, tables)

    def pick(self, *choices: Any) -> Any:
        """Return one of the choices uniformly at random."""
        return self.random.choice(choices)

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        """Return the default with 80% probability, otherwise a random edge case."""
        return default if self.random.random() < 0.8 else self.pick(*edge_cases)

    def hot(self, keys: list[Any]) -> Any:
        """Simulate key skew: return the first key a third of the time, otherwise sample uniformly."""
        return self.pick(keys[0], self.pick(*keys), self.pick(*keys))

    def _serials(self, count: int) -> list[int]:
        row_ids = [
            *range(-70, count - 80),
            *self.random.sample(range(2**40, 2**62), 10),
        ]
        self.random.shuffle(row_ids)
        return row_ids

    def _time(self, step_s: int) -> datetime:
        return FIRST_DAY + timedelta(
            seconds=self.random.randrange(0, DAYS * 86400, step_s)
        )

    def _respelled(self, text: str | None) -> str | None:
        return text and self.mostly(
            text, text.lower(), f"\u00a0{text} ", unicodedata.normalize("NFD", text)
        )

    def _extension(self) -> str | None:
        return self.mostly(
            self._respelled(self.hot(EXTENSIONS)), "EXT\t2", " ", "", None
        )

    def _call_id(self) -> str:
        return f"CG{self.hot(list(range(400))):06d}"

    def _text(self) -> str | None:
        words = [
            self.pick(*NAMES[:-1], *PII_SAMPLES, "gọi", "Khẵn Văn ", "[IP]")
            for _ in range(self.pick(0, 1, 3, 9))
        ]
        return self.mostly(self.pick(" ", "", ", ").join(words), " ", None)

    def _file_name(self) -> str:
        return self.hot(
            ["a.log", "b c+d%20.v2.TXT", "ghi chú.md", "e.json", "f.log.bak", "g.eml"]
        )

    def _call(self, row_id: int) -> dict[str, Any]:
        start = self._time(1800) - timedelta(seconds=self.pick(0, 0, 1))
        direction, queue, project, status = self.pick(
            (
                "OUT",
                "OB-BAOHIEM",
                "TS-BH",
                self.pick("CONNECTED", "CONNECTED", "NO_ANSWER", "FAILED"),
            ),
            ("IN", "IB-CSKH", "CS-VT", self.mostly("ANSWERED", "ABANDONED")),
        )
        return {
            "row_id": row_id,
            "site_id": self.hot([1, 2, 30]),
            "file_date": self.hot(
                [
                    date(2025, 3, 28),
                    date(2025, 3, 30),
                    date(2025, 4, 1),
                    date(2025, 5, 1),
                ]
            ),
            "call_id": self.mostly(
                self._call_id(),
                self._call_id() + " ",
                "CG١٢٣٤٥٦",
                "CG123456\n",
                " ",
                "",
                None,
            ),
            "started_raw": self.mostly(
                self.mostly(str(start), f"\t{start} ", start.isoformat() + "Z"),
                *EDGE_CASE_TIMESTAMPS,
            ),
            "direction": self.mostly(direction, "OUT", "out", None),
            "agent_raw": self._extension(),
            "queue": self.mostly(queue, "IB-CSKH", None),
            "project": self.mostly(project, "KS-HL", "ZZ", "", None),
            "customer_id": self.mostly(
                self._respelled(f"KH{self.hot(list(range(10000, 10040)))}"),
                "KHỎ1",
                " ",
                "",
                None,
            ),
            **{
                column: self.mostly(str(self.random.randrange(400)), *DURATIONS)
                for column in ("wait_s", "talk_s", "hold_s", "acw_s")
            },
            "status": self.mostly(status, "CONNECTED ", "BUSY", None),
            "note": self.mostly(self._respelled(self.pick(*NOTES)), self._text()),
            "parent_call_id": self.mostly(
                self.pick(None, "", " "), self._respelled(self._call_id())
            ),
        }

    def _state(self, row_id: int) -> tuple[Any, ...]:
        state = self.mostly(
            self.pick("LOGIN", "LOGOUT", "LOGOUT", "READY", "READY", "NOT_READY"),
            "NOT_READY",
            "ready",
            None,
        )
        reason = self.pick("Nghỉ giữa ca", "Việc riêng", "Việc riêng ", " ", None)
        site_id = self.pick(1, 2)
        extension = self._extension()
        return (
            row_id,
            site_id,
            extension,
            self.mostly(self._time(1200), self._time(1), None),
            state,
            reason,
        )

    def _punch(self) -> tuple[Any, ...]:
        punched_at = self._time(7200) + timedelta(
            seconds=self.pick(0, 0, 1, 299, 300, 598, 1800, 1860, 3600)
        )
        employee_id = self.mostly(self.hot(EMPLOYEES), "nv1", " ", None)
        return (
            employee_id,
            self.mostly(punched_at, punched_at, None),
            self.mostly("MCC-01", "MCC-02", "X", None),
        )

    def _pay_rate(self, row_id: int) -> tuple[Any, ...]:
        rate = self.pick(*map(Decimal, ("41000.50", "60000", "0", "-5")), None)
        return (
            row_id,
            self._respelled(self.hot(EMPLOYEES)),
            self.mostly(self._time(86400).date(), None),
            rate,
        )

    def _roster(self) -> list[tuple[Any, ...]]:
        shift_dates = [
            FIRST_DAY.date() + timedelta(days=offset) for offset in range(-1, DAYS + 1)
        ]
        return [
            (
                employee_id,
                shift_date,
                self.mostly(self.pick("DAY", "NIGHT", "LATE"), "OFF", "day", None),
            )
            for employee_id in ["", *EMPLOYEES]
            for shift_date in shift_dates
        ]

    def _request(self) -> tuple[Any, ...]:
        request_type = self.pick(
            "OT",
            "OT",
            "OT",
            "PHEP_NGAY",
            "PHEP_NUA_NGAY_SANG",
            "PHEP_NUA_NGAY_CHIEU",
            None,
        )
        hours = self.pick(*map(Decimal, ("0.4", "0.5", "1.9", "2.0", "-1.0")), None)
        approval = self.mostly(self.pick("Đã duyệt", "Chờ duyệt"), "Bác đơn", None)
        employee_id = self.mostly(self.hot(EMPLOYEES), None)
        return (
            employee_id,
            self.mostly(self._time(86400).date(), None),
            request_type,
            hours,
            approval,
            self._text(),
        )

    def _employee(self, employee_id: str) -> dict[str, Any]:
        return {
            "employee_id": employee_id,
            "full_name": self._respelled(
                NAMES[EMPLOYEES.index(employee_id) % len(NAMES)]
            ),
            "agent_code": self._extension(),
            "site_id": self.mostly(self.pick(1, 2), None),
            "team": self.mostly(self.pick("A", "B"), None),
            "project": self.mostly(self.pick("TS-BH", "CS-VT"), "KS-HL", None),
            "hire_date": self.pick(
                date(2022, 5, 9),
                date(2023, 12, 31),
                date(2024, 1, 1),
                date(2025, 3, 29),
                None,
            ),
            "contract": "Chính thức",
            "phone": self.pick("0312 000\u00a0111", "12", " ", None),
            "email": self.pick(PII_SAMPLES[0], "", None),
            "birth_date": self.pick(
                "1990-02-28",
                " 1990/12/01",
                "02/13/1991",
                "13/02/1992",
                "1990-02-30",
                "1990-2-3",
                "?",
                None,
            ),
            "address": "1 ngõ Sỡm",
            "citizen_no": self.pick("000123456789", "123456789", None),
            "backup_contact": self.pick(*PII_SAMPLES[:2], None),
            "remark": self._text(),
        }
