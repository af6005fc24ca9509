"""Profile new exports for PII and draft an anonymization policy from the results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callfloor.functions.columns import first_matching_label, safe_ratio
from callfloor.functions.pii import contains_pii
from callfloor.functions.text import is_not_blank
from callfloor.operators.privacy.policy import ColumnRule, Policy

PROFILED_TYPES = {"email_pct": "EMAIL", "phone_pct": "PHONE", "cccd_pct": "CCCD"}

# Substrings of Vietnamese and English column names that suggest an anonymization method. The first match wins.
NAME_HINTS = {
    "pseudonym": ("ten", "name", "nguoi_lien_he"),
    "mask": (
        "sdt",
        "dien_thoai",
        "phone",
        "mobile",
        "tel",
        "cccd",
        "cmnd",
        "so_giay_to",
        "stk",
        "so_tai_khoan",
        "account_no",
    ),
    "redact": ("email", "dia_chi", "address", "ip"),
    "year": ("ngay_sinh", "dob", "birth"),
    "token": (
        "ma_nv",
        "ma_nhan_vien",
        "employee_id",
        "ma_tong_dai",
        "ma_agent",
        "ma_khach_hang",
        "customer_id",
        "user_id",
    ),
    "date_month": ("ngay_vao_lam", "hire_date"),
}

# At or above this percentage of matching cells, a column is treated as a PII field rather than text with some PII.
DEDICATED_COLUMN_PCT = 50
SUGGESTED_KEEP_LAST = 3
SUGGESTED_PREFIX_LENGTH = 8

_COLUMN_KEYS = ["table_order", "table_name", "column_name"]


def unpivot_tables(
    tables: Mapping[str, DataFrame], text_only: bool = True
) -> DataFrame:
    """Unpivot string columns to one ``cell`` per row, with ``table_order``, ``table_name`` and ``column_name``.

    Each column gets a null placeholder row so that it appears in the profile even when empty. Non-string
    columns also get a placeholder unless ``text_only`` is set.
    """
    unpivoted_dfs = []
    for table_order, (name, table) in enumerate(tables.items()):
        string_cols = {
            index: field.name
            for index, field in enumerate(table.schema)
            if isinstance(field.dataType, StringType)
        }
        column_names = F.lit(
            list(string_cols.values()) if text_only else table.columns
        ).cast("array<string>")
        cells = table.sparkSession.range(1).select(
            F.explode(column_names), F.lit(None).cast("string")
        )
        if string_cols:
            stack_args = [
                arg
                for index, column in string_cols.items()
                for arg in (F.lit(column), F.col(f"_{index}"))
            ]
            positional_df = table.toDF(
                *[f"_{index}" for index in range(len(table.columns))]
            )
            cells = cells.union(
                positional_df.select(F.stack(F.lit(len(string_cols)), *stack_args))
            )
        unpivoted_dfs.append(
            cells.toDF("column_name", "cell").withColumns(
                {"table_order": F.lit(table_order), "table_name": F.lit(name)}
            )
        )
    return reduce(DataFrame.unionByName, unpivoted_dfs)


def profile_cells(cells: DataFrame) -> DataFrame:
    """Compute each column's ``filled_cells`` and the percentage with an email, phone number or citizen ID."""
    # Fast path: most cells start with a visible ASCII character and can skip the full blank check.
    non_blank_count = F.count_if(F.col("cell").between("!", "~") | is_not_blank("cell"))
    pii_percentages = [
        safe_ratio(
            F.count_if(contains_pii("cell", [pii_type])), non_blank_count, 100
        ).alias(name)
        for name, pii_type in PROFILED_TYPES.items()
    ]
    return cells.groupBy(*_COLUMN_KEYS).agg(
        non_blank_count.alias("filled_cells"), *pii_percentages
    )


def infer_method_from_name() -> Column:
    """Return the anonymization method inferred from ``column_name``, or null if no hint matches."""
    return first_matching_label(
        {
            method: F.lower("column_name").rlike("|".join(hints))
            for method, hints in NAME_HINTS.items()
        }
    )


def suggest_rules(profile: DataFrame) -> DataFrame:
    """Suggest a ``method`` and its options for each column name that needs anonymization.

    The first table with a suggestion wins, and name hints take precedence over content. Hints match
    any substring of a name, so review the draft manually before using it.
    """
    column_name = F.lower("column_name")
    email_pct, *other_pcts = (F.round(pct_col, 1) for pct_col in PROFILED_TYPES)
    max_pct = F.greatest(email_pct, *other_pcts)
    is_pii_column = max_pct >= DEDICATED_COLUMN_PCT
    content_method = first_matching_label(
        {
            "redact": is_pii_column & (email_pct == max_pct),
            "mask": is_pii_column,
            "scan": max_pct > 0,
        }
    )

    letters = F.regexp_replace(
        F.upper(F.regexp_replace(column_name, r"\A(?:ma|so|id)_", "")), "[^A-Z]", ""
    )
    prefix = F.when(
        letters != "", F.substring(letters, 1, SUGGESTED_PREFIX_LENGTH)
    ).otherwise(ColumnRule.prefix)
    return (
        profile.withColumn(
            "method", F.coalesce(infer_method_from_name(), content_method)
        )
        .filter("method IS NOT NULL")
        .groupBy("column_name")
        .agg(F.min(F.struct("table_order", "table_name", "method")).alias("first"))
        .select("column_name", "first.table_name", "first.method")
        .withColumns(
            {
                "prefix": F.when(F.col("method").isin("token", "pseudonym"), prefix),
                "keep_last": F.when(F.col("method") == "mask", SUGGESTED_KEEP_LAST),
            }
        )
    )


def draft_policy(
    suggestions: DataFrame, date_formats: Sequence[str] = ColumnRule.formats
) -> Policy:
    """Build a policy from ``suggestions``, which has one row per column name."""
    rules = {}
    for row in suggestions.drop("table_name").collect():
        options = {
            option: value for option, value in row.asDict().items() if value is not None
        }
        column = options.pop("column_name")
        if row.method in ("year", "date_month"):
            options["formats"] = date_formats
        rules[column] = ColumnRule(**options)
    return Policy(dict(sorted(rules.items())))
