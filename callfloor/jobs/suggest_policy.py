"""Draft and evaluate an anonymization policy for CSV files of any schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.columns import first_matching_label
from callfloor.operators.privacy.policy import ColumnRule
from callfloor.operators.privacy.profiling import (
    PROFILED_TYPES,
    draft_policy,
    infer_method_from_name,
    profile_cells,
    suggest_rules,
    unpivot_tables,
)
from callfloor.operators.privacy.trial import find_residual_pii
from callfloor.sources.csv_files import LINEAGE, CsvFiles
from callfloor.sources.filesystem import write_json
from callfloor.sources.reports import csv_writer, new_run_id
from callfloor.sources.scratch import materialize

_COLUMN_KEY = ["table_name", "column_name"]


def profile_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Profile every column of every file for PII."""
    csv_files = CsvFiles.read(spark, patterns)
    # Add an empty row per file so that the columns of header-only files appear in the profile.
    headers = csv_files.files.selectExpr("file_name", "header", "array() AS cells")
    cells = headers.unionByName(
        csv_files.records("header"), allowMissingColumns=True
    ).selectExpr(
        "file_name AS table_order",
        "file_name AS table_name",
        "inline(arrays_zip(header, cells)) AS (column_name, cell)",
    )
    return profile_cells(cells.filter("column_name IS NOT NULL"))


class PolicyDraft:
    """A policy inferred from a PII profile and written as JSON, with supporting evidence in a sibling directory.

    Attributes:
        suggestions: One row per column name in the policy.
        evidence: The ``method``, its ``basis`` and the hit rates per table and column. Contains no cell values.
    """

    def __init__(
        self,
        profile: DataFrame,
        path: str,
        date_formats: Sequence[str] = ColumnRule.formats,
    ) -> None:
        profile = materialize(profile)
        self.suggestions = materialize(suggest_rules(profile))
        self.policy = draft_policy(self.suggestions, date_formats)
        basis = first_matching_label(
            {
                "name": infer_method_from_name().isNotNull(),
                "cells": F.col("method").isNotNull(),
            },
            "unlisted",
        )
        self.evidence = profile.join(
            self.suggestions.select("column_name", "method"), "column_name", "left"
        ).select(
            *_COLUMN_KEY,
            F.coalesce("method", F.lit("scan")).alias("method"),
            basis.alias("basis"),
            *PROFILED_TYPES,
        )
        self._folder = f"{path.removesuffix('.json')}_evidence/{new_run_id()}"
        write_json(profile.sparkSession, path, self.policy.to_dict())
        csv_writer(self.evidence).save(f"{self._folder}/hit_rates")

    def try_on(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Apply the policy, then save and return the evidence for each text column with its residual PII counts."""
        text_columns = unpivot_tables(
            {name: table.limit(0) for name, table in tables.items()}
        ).select(*_COLUMN_KEY)
        evidence = self.evidence.join(text_columns, _COLUMN_KEY, "left_semi")
        report = materialize(
            evidence.join(find_residual_pii(tables, self.policy), _COLUMN_KEY, "left")
        )
        csv_writer(report).save(f"{self._folder}/trial")
        return report


def evaluate_policy_on_tables(
    tables: Mapping[str, DataFrame],
    path: str,
    date_formats: Sequence[str] = ColumnRule.formats,
) -> DataFrame:
    """Draft a policy from the tables and evaluate it on all their rows."""
    return PolicyDraft(
        profile_cells(unpivot_tables(tables, text_only=False)), path, date_formats
    ).try_on(tables)


def evaluate_policy_on_files(
    spark: SparkSession, patterns: Sequence[str], path: str
) -> DataFrame:
    """Run :func:`evaluate_policy_on_tables` on CSV files.

    Files with the same header are treated as one table, named after the first file.
    """
    layouts = CsvFiles.read(spark, patterns).layouts()
    if not layouts:
        raise InputError("none of the files has a header")
    return evaluate_policy_on_tables(
        {layout.first_file: layout.read().drop(*LINEAGE) for layout in layouts}, path
    )
