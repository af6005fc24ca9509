"""Load the cleaning job settings: rule parameters and the paths of the four lookup tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callfloor.errors import InputError
from callfloor.jobs.concurrency import run_together
from callfloor.operators.calls.lookups import CleaningLookups
from callfloor.settings import CleaningRules
from callfloor.sources.csv_tables import read_csv_table
from callfloor.sources.file_scan import resolve_patterns
from callfloor.sources.filesystem import read_json
from callfloor.sources.headers import SETTINGS_KEYS
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import SCHEMAS

LOOKUP_TABLES = ("agent_crosswalk", "projects", "shift_catalog", "outcome_map")


def load_cleaning_settings(
    spark: SparkSession, path: str
) -> tuple[CleaningLookups, CleaningRules]:
    """Load a JSON settings file and the lookup tables it references.

    ``lookups`` maps each of :data:`LOOKUP_TABLES` to a CSV file or a ``.parquet`` table. All other keys,
    top-level or under ``limits``, are fields of :class:`CleaningRules`. The lookup tables are materialized
    once, so editing their source files does not affect a running job.
    """
    settings = read_json(spark, path, SETTINGS_KEYS)
    lookup_paths = settings.pop("lookups", {})
    limits = settings.pop("limits", {})
    if missing := [table for table in LOOKUP_TABLES if table not in lookup_paths]:
        raise InputError(f"{path} does not say where to find {missing}")
    rules = CleaningRules.from_dict(settings | limits)
    tables = run_together(
        spark,
        [
            partial(_read_lookup_table, spark, lookup_paths[table], table)
            for table in LOOKUP_TABLES
        ],
    )
    return CleaningLookups.from_tables(*tables), rules


def _read_lookup_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return materialize(
            spark.read.schema(SCHEMAS[table]).parquet(*resolve_patterns(spark, [path]))
        )
    return materialize(read_csv_table(spark, [path], table))
