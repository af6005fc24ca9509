"""Compare the output of two versions of the cleaning rules."""

from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import holds, safe_ratio, total
from callfloor.operators.calls.audit import RULE_CONDITIONS
from callfloor.operators.calls.cleaning import CLEAN_COLUMNS, apply_rules
from callfloor.operators.calls.dedup import TABLE_LINEAGE, Lineage, flag_duplicates
from callfloor.operators.calls.lookups import CleaningLookups
from callfloor.operators.calls.tags import rule_descriptions
from callfloor.settings import CleaningRules
from callfloor.sources.tables import CALL_COLUMNS

_VERSION_LABELS = ("old", "new")
_CHANGED_CONDITION = "NOT is_repeat AND old.clean <> new.clean"


@dataclass(frozen=True)
class RuleVersion:
    """The lookups and settings that define one version of the cleaning rules."""

    lookups: CleaningLookups
    rules: CleaningRules


def compare_rule_versions(
    raw_calls: DataFrame,
    old: RuleVersion,
    new: RuleVersion,
    lineage: Lineage = TABLE_LINEAGE,
) -> DataFrame:
    """Apply both rule versions to every record and return the results as ``old`` and ``new`` structs.

    Each struct holds the ``clean`` row, ``handle_s`` and ``touch``, an array flagging the rules that affect
    the record. The raw columns are carried along with the first result to avoid joining the two.
    """
    raw_struct = F.struct(*CALL_COLUMNS).alias("raw")
    df = flag_duplicates(raw_calls, lineage).select(
        lineage.position, *lineage.file, "is_repeat", raw_struct
    )
    # A lambda breaks whole-stage codegen. Both versions in one stage would be too large for the JVM to compile.
    rule_flags = F.transform(
        F.array(*map(F.expr, RULE_CONDITIONS.values())), holds
    ).alias("touch")
    result = F.struct(F.struct(*CLEAN_COLUMNS).alias("clean"), "handle_s", rule_flags)
    for label, version in zip(_VERSION_LABELS, (old, new)):
        cleaned = apply_rules(
            df.select("*", "raw.*"), version.lookups, version.rules, lineage
        )
        df = cleaned.select(*df.columns, result.alias(label))
    return df.drop("raw")


def compact_unchanged_rows(comparison: DataFrame) -> DataFrame:
    """Reduce storage for unchanged and duplicate rows by nulling the clean fields :func:`rule_changes` ignores."""
    required_cols = ("project", "aht_eligible")

    def compact_version(label: str) -> Column:
        fields = [
            (
                F.col(f"{label}.clean.{name}")
                if name in required_cols
                else F.lit(None).cast(dtype).alias(name)
            )
            for name, dtype in CLEAN_COLUMNS.items()
        ]
        return F.when(F.expr(_CHANGED_CONDITION), F.col(label)).otherwise(
            F.col(label).withField("clean", F.struct(*fields))
        )

    return comparison.withColumns(
        {label: compact_version(label) for label in _VERSION_LABELS}
    )


def changed_calls(comparison: DataFrame) -> DataFrame:
    """Return the deduplicated records whose clean row changed, with both versions as ``old`` and ``new``."""
    changed = comparison.filter(_CHANGED_CONDITION).drop("is_repeat")
    return changed.withColumns(
        {label: F.col(f"{label}.clean") for label in _VERSION_LABELS}
    )


def rule_changes(comparison: DataFrame) -> DataFrame:
    """Count affected, gained and lost rows per project and rule, including zeros, with old and new project AHT."""

    def count_rows(index: int, rule: str) -> Column:
        old, new = (F.col(f"{label}.touch")[index] for label in _VERSION_LABELS)
        filters = {
            "old_rows": old,
            "new_rows": new,
            "gained": new & ~old,
            "lost": old & ~new,
        }
        return F.struct(
            F.lit(rule).alias("rule"),
            *[F.count_if(cond).alias(name) for name, cond in filters.items()],
        )

    def compute_aht(label: str) -> Column:
        is_eligible = F.expr(f"NOT is_repeat AND {label}.clean.aht_eligible")
        return safe_ratio(
            total(f"{label}.handle_s", is_eligible), F.count_if(is_eligible)
        ).alias(f"{label}_aht_s")

    metric_cols = ["old_rows", "new_rows", "gained", "lost", "old_aht_s", "new_aht_s"]
    return (
        comparison.groupBy("old.clean.project")
        .agg(
            F.array(*starmap(count_rows, enumerate(RULE_CONDITIONS))).alias("counts"),
            *map(compute_aht, _VERSION_LABELS),
        )
        .select("*", F.inline("counts"))
        .select("project", "rule", *rule_descriptions("rule"), *metric_cols)
    )
