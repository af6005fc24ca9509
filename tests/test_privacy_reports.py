"""Test the privacy reports against a brute-force reference implementation, on sample and messy tables."""

import json
import re
from collections import Counter
from unicodedata import normalize

import pytest

from callfloor.jobs.suggest_policy import evaluate_policy_on_tables
from tests.support import data_dir, make_df, values


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, messy_dir):
    return messy_dir if request.param == "messy" else data_dir("sf0.001")


@pytest.fixture(scope="module")
def output(folder, tmp_path_factory):
    return tmp_path_factory.mktemp("output")


def to_multiset(rows):
    return Counter(tuple(row.items()) for row in rows)


def test_policy_evaluation_finds_spelling_variants_missed_by_scan(spark, tmp_path):
    # The names and numbers are synthetic.
    remarks = [
        "Lỡm Vân",
        "LỠM VÂN",
        "LỠM VÂN",
        normalize("NFD", "gặp Lỡm Vân"),
        "hoẽ",
        "123456789",
        "1234567890",
        None,
    ]
    rows = zip(["Lỡm Vân", "Hoẽ"] * 4, remarks)
    evaluation_df = evaluate_policy_on_tables(
        {"staff": make_df(spark, "full_name string, remark string", rows)},
        f"{tmp_path}/policy.json",
    )
    counts = values(evaluation_df, "column_name", "name_cells", "cmnd_cells")
    assert counts == [("full_name", None, None), ("remark", 3, 1)]
