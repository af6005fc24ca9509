"""Business rule configuration for call cleaning, attendance and pay."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any

from callfloor.errors import InputError
from callfloor.vocabulary import (
    ABANDONED,
    ANSWERED,
    CONNECTED,
    INBOUND,
    OUTBOUND,
    SALES,
    SUPPORT,
)


@dataclass(frozen=True)
class Direction:
    """The expected queue, project and statuses for one call direction."""

    queue: str
    project: str
    statuses: Sequence[str]


# Allowed values for each direction, as defined in the data dictionary.
DIRECTIONS = {
    INBOUND: Direction("IB-CSKH", SUPPORT, (ANSWERED, ABANDONED)),
    OUTBOUND: Direction(
        "OB-BAOHIEM", SALES, (CONNECTED, "NO_ANSWER", "BUSY", "FAILED")
    ),
}

# Level-1 outcome of each status: contacted, not contacted, answered or abandoned.
OUTCOME_BY_STATUS = {
    CONNECTED: "Liên hệ được",
    "NO_ANSWER": "Không liên hệ được",
    "BUSY": "Không liên hệ được",
    "FAILED": "Không liên hệ được",
    ANSWERED: "Được nghe",
    ABANDONED: "Bỏ máy",
}


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning rules. ``version`` is recorded in every audit report."""

    version: str = "v1"
    utc_offset_hours: int = 7
    stuck_line_s: int = 7200
    directions: Mapping[str, Direction] = field(default_factory=DIRECTIONS.copy)
    connected_statuses: Sequence[str] = (ANSWERED, CONNECTED)
    outcome_by_status: Mapping[str, str] = field(default_factory=OUTCOME_BY_STATUS.copy)
    call_id_pattern: str = r"CG\d{6,}"
    customer_id_pattern: str = r"KH\d{5,}"

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "CleaningRules":
        """Build rules from parsed JSON, using defaults for omitted settings."""
        kwargs = dict(settings)
        try:
            if "directions" in kwargs:
                kwargs["directions"] = {
                    name: Direction(**spec)
                    for name, spec in kwargs["directions"].items()
                }
            return cls(**kwargs)
        except TypeError as error:
            raise InputError(f"invalid cleaning rules: {error}") from error


@dataclass(frozen=True)
class AttendancePolicy:
    """Thresholds of the attendance policy.

    Attributes:
        double_punch_s: Punches closer together than this are treated as duplicates.
        reach_s: Tolerance before and after a shift when matching punches and logins to it.
        grace_min: Late arrival or early exit below this is ignored.
        half_workday_min: Above this, half a workday is deducted instead of the missed minutes.
        missing_punch_allowance: Missing punches allowed per month.
        late_allowance: Late arrivals allowed per month without losing the attendance bonus.
        overtime_block_min: Overtime is counted in whole blocks of this length.
        idle_allowance_s: Time allowed per shift between clocking in and logging in.
        devices: IDs of the time clocks in use.
    """

    double_punch_s: int = 300
    reach_s: int = 4 * 3600
    grace_min: int = 5
    half_workday_min: int = 30
    missing_punch_allowance: int = 3
    late_allowance: int = 3
    overtime_block_min: int = 30
    idle_allowance_s: int = 900
    devices: Sequence[str] = ("MCC-01", "MCC-02")


@dataclass(frozen=True)
class PayRates:
    """The standard hourly rate, and the overtime, night and holiday premiums under Vietnam's Labor Code."""

    hourly: Decimal = Decimal(50000)
    overtime_factor: Decimal = Decimal("1.5")
    night_premium: Decimal = Decimal("0.3")
    holiday_premium: Decimal = Decimal(3)
    night_start_hour: int = 22
    night_end_hour: int = 6


DEFAULT_RULES = CleaningRules()
DEFAULT_ATTENDANCE = AttendancePolicy()
DEFAULT_PAY = PayRates()
