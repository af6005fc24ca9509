"""Traffic-light KPI grading based on versioned threshold bands."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import ColumnLike, as_column, first_matching_label
from callfloor.vocabulary import SALES, SUPPORT

Range = Sequence[float | None]


@dataclass(frozen=True)
class Band:
    """Grading thresholds for one metric, applied to one project or all projects.

    Each range is an inclusive ``(low, high)`` pair, where ``None`` means unbounded. A value
    outside ``plausible`` is graded ``check`` because it suggests a data error. Otherwise
    ``green`` is tested before ``yellow``, and a value in neither range is red.
    """

    metric: str
    green: Range
    yellow: Range
    project: str | None = None
    plausible: Range = (None, None)

    def grade(self, value: Column) -> Column:
        """Grade a value, returning null for null input."""
        return first_matching_label(
            {
                None: value.isNull(),
                "check": ~_is_in_range(value, self.plausible),
                "green": _is_in_range(value, self.green),
                "yellow": _is_in_range(value, self.yellow),
            },
            otherwise="red",
        )


def _is_in_range(value: Column, bounds: Range) -> Column:
    low, high = bounds
    return value.between(
        float("-inf") if low is None else low, float("inf") if high is None else high
    )


@dataclass(frozen=True)
class KpiBands:
    """A versioned set of KPI bands. Changing any band requires a new version."""

    version: str
    bands: Sequence[Band]

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> "KpiBands":
        """Build bands from parsed JSON with the keys ``version`` and ``bands``."""
        try:
            return cls(
                settings["version"], tuple(Band(**band) for band in settings["bands"])
            )
        except (KeyError, TypeError) as error:
            raise InputError(f"invalid KPI bands: {error}") from error

    def grade(
        self, metric: str, value: ColumnLike, project: ColumnLike = "project"
    ) -> Column:
        """Grade a metric value, returning null if no band applies to the row's project."""
        value = as_column(value)
        grades = [
            (
                band.grade(value)
                if band.project is None
                else F.when(as_column(project) == band.project, band.grade(value))
            )
            for band in self.bands
            if band.metric == metric
        ]
        return F.coalesce(*grades, F.lit(None).cast("string"))


_UP_TO_100 = (None, 100)

# Targets from the KPI dictionary. Rates are percentages and durations are in seconds.
DEFAULT_BANDS = KpiBands(
    "v1",
    (
        Band("answer_rate", green=(90, None), yellow=(85, None)),
        Band("calls_per_hour", green=(21, 27), yellow=(18, None), project=SALES),
        Band("calls_per_hour", green=(6.5, None), yellow=(5.5, None), project=SUPPORT),
        Band(
            "successes_per_hour", green=(1.1, None), yellow=(0.8, None), project=SALES
        ),
        Band("close_rate", green=(10, None), yellow=(7, None)),
        Band("average_handle_time", green=(170, 220), yellow=(150, 260), project=SALES),
        Band(
            "average_handle_time",
            green=(None, 360),
            yellow=(None, 420),
            project=SUPPORT,
        ),
        Band("login_rate", green=(95, None), yellow=(90, None), plausible=_UP_TO_100),
        Band(
            "productive_rate",
            green=(57, None),
            yellow=(50, None),
            project=SALES,
            plausible=_UP_TO_100,
        ),
        Band(
            "productive_rate",
            green=(60, None),
            yellow=(55, None),
            project=SUPPORT,
            plausible=_UP_TO_100,
        ),
        Band(
            "occupancy",
            green=(60, 80),
            yellow=(55, 88),
            project=SALES,
            plausible=_UP_TO_100,
        ),
        Band(
            "occupancy",
            green=(75, 85),
            yellow=(65, 90),
            project=SUPPORT,
            plausible=_UP_TO_100,
        ),
        Band("shrinkage", green=(None, 12), yellow=(None, 20), plausible=(0, None)),
        Band("adherence", green=(95, None), yellow=(90, None), plausible=_UP_TO_100),
        Band("late_shifts", green=(None, 0), yellow=(None, 3)),
        Band("presence_gap", green=(None, 30 * 60), yellow=(None, 60 * 60)),
        Band("wasted_time", green=(None, 2 * 3600), yellow=(None, 5 * 3600)),
    ),
)
