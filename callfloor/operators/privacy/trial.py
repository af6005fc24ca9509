"""Dry-run an anonymization policy and measure the residual PII in its output."""

from collections.abc import Mapping
from functools import reduce
from secrets import token_bytes

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import total
from callfloor.functions.pii import contains_pii
from callfloor.functions.text import nfc
from callfloor.operators.privacy.aliases import (
    SPELLING_SCHEMA,
    new_spellings,
    sightings,
)
from callfloor.operators.privacy.names import MIN_NAME_LENGTH, KnownNames
from callfloor.operators.privacy.policy import Policy
from callfloor.operators.privacy.profiling import unpivot_tables
from callfloor.operators.privacy.tables import Secrets, apply_policy
from callfloor.sources.scratch import materialize
from callfloor.sources.tables import empty_table

_COLUMN_KEYS = ["table_name", "column_name"]


def find_residual_pii(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Anonymize the tables and scan the output with broader matching than the policy uses.

    For each string column that is not tokenized or pseudonymized, ``name_cells`` counts cells with a known name
    (ignoring case and Unicode normalization form) and ``cmnd_cells`` counts cells with a nine-digit number.
    """
    spellings = _build_alias_table(tables, policy)
    secrets = Secrets.of(token_bytes(32), spellings)
    excluded_cols = [
        name
        for name, rule in policy.columns.items()
        if rule.method in ("token", "pseudonym")
    ]
    anonymized_tables = {
        name: apply_policy(table.drop(*excluded_cols), policy, secrets).copy()
        for name, table in tables.items()
    }
    scan_cols = {
        "has_id": contains_pii("cell", ["CMND"]),
        "texts": F.array(F.lower(nfc("cell"))),
    }
    names = spellings.filter(F.length("spelling") >= MIN_NAME_LENGTH).withColumn(
        "spelling", F.lower("spelling")
    )
    known_names = KnownNames(names)
    cell_counts = (
        unpivot_tables(anonymized_tables)
        .groupBy(
            *_COLUMN_KEYS,
            _pii_candidate_or_null(F.col("cell"), known_names).alias("cell"),
        )
        .count()
    )
    scanned_cells = known_names.replace_in(
        materialize(cell_counts.withColumns(scan_cols).drop("cell")), "texts"
    )
    return scanned_cells.groupBy(*_COLUMN_KEYS).agg(
        total("count", F.col("name_hits") > 0).alias("name_cells"),
        total("count", F.col("has_id")).alias("cmnd_cells"),
    )


def _pii_candidate_or_null(cell: Column, known_names: KnownNames) -> Column:
    """Null out cells that cannot contain a name or CMND number, to avoid shuffling IDs and timestamps."""
    byte_length = F.octet_length(cell)
    is_candidate = (
        (byte_length > F.length(cell))
        | known_names.may_occur_in(F.lower(cell))
        | contains_pii(cell, ["CMND"])
    )
    return F.when((byte_length >= MIN_NAME_LENGTH) & is_candidate, cell)


def _build_alias_table(tables: Mapping[str, DataFrame], policy: Policy) -> DataFrame:
    """Build a temporary alias table for the pseudonym columns, numbered in the order of each table's first column."""
    occurrence_dfs = []
    for table in tables.values():
        positional_df = table.toDF(
            *[f"_{index}" for index in range(len(table.columns))]
        )
        for index, rule in enumerate(map(policy.columns.get, table.columns)):
            if rule and rule.method == "pseudonym":
                name, sort_key = (
                    F.col(column).cast("string") for column in (f"_{index}", "_0")
                )
                occurrence_dfs.append(
                    sightings(
                        positional_df, name, sort_key, rule.prefix, rule.normalize
                    )
                )
    empty_aliases = empty_table(
        next(iter(tables.values())).sparkSession, SPELLING_SCHEMA
    )
    return (
        materialize(
            new_spellings(reduce(DataFrame.union, occurrence_dfs), empty_aliases, run=1)
        )
        if occurrence_dfs
        else empty_aliases
    )
