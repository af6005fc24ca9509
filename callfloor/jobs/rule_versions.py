"""Record a proposed version of the cleaning rules and its impact."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from callfloor.errors import InputError
from callfloor.operators.calls.versions import (
    RuleVersion,
    changed_calls,
    compare_rule_versions,
    rule_changes,
    compact_unchanged_rows,
)
from callfloor.session import CODEGEN_SETTINGS, default_settings
from callfloor.sources.filesystem import write_json
from callfloor.sources.reports import csv_writer, new_run_id
from callfloor.sources.scratch import materialize, temporary_table


def propose_version(
    raw_calls: DataFrame,
    old: RuleVersion,
    new: RuleVersion,
    reason: str,
    output_dir: str,
) -> DataFrame:
    """Compare two rule versions on the raw calls and return the matches gained and lost per rule and project.

    Writes that summary and the calls whose cleaned rows differ to a new directory under ``output_dir``.
    ``version.json`` is written last and contains the new settings, the date and the reason.
    """
    if not reason.strip() or old.rules.version == new.rules.version:
        raise InputError(
            "a new version of the rules needs a reason and a name of its own"
        )
    run_dir = f"{output_dir}/{new_run_id()}"
    comparison = compact_unchanged_rows(compare_rule_versions(raw_calls, old, new))
    with default_settings(raw_calls.sparkSession, CODEGEN_SETTINGS), temporary_table(
        comparison
    ) as staged_comparison:
        changed_calls(staged_comparison).write.parquet(f"{run_dir}/changed_calls")
        changes = materialize(rule_changes(staged_comparison))
    csv_writer(changes).save(f"{run_dir}/rule_changes")
    metadata = {
        "replaces": old.rules.version,
        "date": date.today().isoformat(),
        "reason": reason,
        **asdict(new.rules),
    }
    write_json(raw_calls.sparkSession, f"{run_dir}/version.json", metadata)
    return changes
