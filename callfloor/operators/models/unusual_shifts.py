"""Flag shifts whose calls, pauses or logged-in time are outliers within their project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import HOUR_S
from callfloor.functions.columns import holds, safe_ratio
from callfloor.operators.core.joins import Lookup
from callfloor.operators.workforce.shifts import SHIFT_KEYS
from callfloor.sources.scratch import materialize

# Each feature is (numerator, denominator, scale, minimum standard deviation). The minimum
# prevents trivial deviations from being flagged in low-variance projects.
FEATURES = {
    "calls_per_login_hour": ("calls", "login_s", HOUR_S, 1.0),
    "work_s_per_call": ("productive_s", "calls", 1, 10.0),
    "ready_pct": ("ready_s", "login_s", 100, 3.0),
    "personal_pct": ("personal_s", "login_s", 100, 3.0),
    "logged_in_pct": ("login_s", "presence_s", 100, 3.0),
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_TO_SIGMA_RATIO = 1.349


def score_shifts(
    facts: DataFrame, threshold: float = 3.5, min_shifts: int = 20
) -> DataFrame:
    """Score every shift with a punch or a login by its most extreme feature.

    Each project's baseline is the median and interquartile range of each feature, which are robust to
    outliers. ``score`` is the absolute robust z-score, ``feature``, ``value`` and ``usual_value``
    explain it, and ``unusual`` flags scores above the threshold. A feature that is non-null for fewer
    than ``min_shifts`` shifts of a project is not scored. A shift with punches but no login counts
    as 0% logged in, even if a missing punch leaves its duration unknown.
    """
    features = {
        name: safe_ratio(numerator, denominator, scale)
        for name, (numerator, denominator, scale, _) in FEATURES.items()
    }
    features["logged_in_pct"] = F.when(F.col("sessions") == 0, 0.0).otherwise(
        features["logged_in_pct"]
    )
    worked_shifts = facts.filter("sessions > 0 OR punch_groups > 0").withColumns(
        features
    )
    shifts = materialize(
        worked_shifts.select(*SHIFT_KEYS, "team", "project", *features)
    )
    quartiles = [
        F.when(
            F.count(name) >= min_shifts, F.percentile_approx(name, [0.25, 0.5, 0.75])
        ).alias(f"{name}_quartiles")
        for name in FEATURES
    ]
    baselines = Lookup.measured(
        materialize(shifts.groupBy("project").agg(*quartiles)), ["project"]
    )

    deviations = []
    for name, (*_, min_stddev) in FEATURES.items():
        q1, median, q3 = (F.col(f"{name}_quartiles")[index] for index in range(3))
        score = F.abs(F.col(name) - median) / F.greatest(
            (q3 - q1) / _IQR_TO_SIGMA_RATIO, F.lit(min_stddev)
        )
        explanation_cols = [
            F.lit(name).alias("feature"),
            F.col(name).alias("value"),
            median.alias("usual_value"),
        ]
        deviations.append(
            F.when(score.isNotNull(), F.struct(score.alias("score"), *explanation_cols))
        )
    return (
        baselines.attach(shifts, *SHIFT_KEYS)
        .withColumn("worst", F.greatest(*deviations))
        .select(
            *SHIFT_KEYS,
            "team",
            "project",
            "worst.*",
            holds(F.col("worst.score") > threshold).alias("unusual"),
        )
    )
