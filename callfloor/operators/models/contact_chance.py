"""Predict whether an outbound attempt reaches the customer.

The probability is the overall contact rate plus one effect per factor, such as the hour and the customer.
Each effect is the mean residual after the preceding factors, shrunk toward zero according to the
estimated noise (empirical Bayes). Fitting a factor takes one aggregation, so high-cardinality
factors such as the customer are practical.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.text import canonical_code
from callfloor.operators.core.joins import Lookup
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import CONNECTED

DEFAULT_FACTORS = ("call_hour", "customer")

# Clip predictions so that no attempt is scored as impossible or certain.
PROBABILITY_BOUNDS = (0.01, 0.99)


def predict_contact_chance(
    attempts: DataFrame, from_day: date, factors: Sequence[str] = DEFAULT_FACTORS
) -> DataFrame:
    """Train on attempts before ``from_day`` and predict the contact probability (``chance``) of the rest."""
    examples = materialize(
        attempts.withColumn(
            "customer", F.nullif(canonical_code("customer_id"), F.lit(""))
        ).select(
            "row_id",
            *factors,
            (F.col("status") == CONNECTED).alias("connected"),
            (F.col("call_date") < from_day).alias("is_training"),
        )
    )
    base_rate = (
        examples.filter("is_training")
        .selectExpr("coalesce(avg(int(connected)), 0.5D)")
        .first()[0]
    )
    scored = examples.withColumn("chance", F.lit(base_rate))
    for factor in factors:
        effects = _fit_effects(scored.filter("is_training"), factor)
        scored = (
            effects.attach(scored, "row_id")
            .withColumn("chance", F.expr("chance + coalesce(effect, 0)"))
            .drop("effect")
        )
    lower_bound, upper_bound = map(F.lit, PROBABILITY_BOUNDS)
    probability = F.round(F.least(F.greatest("chance", lower_bound), upper_bound), 6)
    return scored.filter("NOT is_training").select(
        "row_id", "connected", probability.alias("chance")
    )


def _fit_effects(training: DataFrame, factor: str) -> Lookup:
    residual_stats = materialize(
        training.filter(F.col(factor).isNotNull())
        .withColumn("error", F.expr("int(connected) - chance"))
        .groupBy(factor)
        .agg(
            F.count("*").alias("n"),
            F.sum("error").alias("errors"),
            F.expr("sum(error * error) AS squares"),
        )
    )
    # Residuals in a group are correlated only through its effect, so their covariance estimates the effect variance.
    effect_variance, total_variance = residual_stats.selectExpr(
        "try_divide(sum((errors * errors - squares) / n), sum(n - 1))",
        "sum(squares) / sum(n)",
    ).first()
    if effect_variance is None or effect_variance <= 0:
        effect = F.lit(0.0)
    else:
        effect = F.col("errors") / (
            F.col("n") + max(total_variance / effect_variance - 1, 1)
        )
    return Lookup.measured(
        residual_stats.select(factor, effect.alias("effect")), [factor]
    )
