"""CLI tests for anonymizing files, loading tables and running reports. The personal data and secret are synthetic."""

import csv
import json
from pathlib import Path
from unicodedata import normalize

import pytest

from callfloor.cli import SECRET_VARIABLE, main
from callfloor.errors import ExitCode
from callfloor.sources.tables import read_table
from tests.support import (
    at,
    make_call_records,
    day,
    read_anonymized_parts,
    values,
    write_csv,
)

SECRET = "only-for-this-test"
EXAMPLE_POLICY = Path(__file__).parents[1] / "examples" / "policy.json"


@pytest.fixture
def exports(tmp_path):
    files = {
        "a.v1.CSV": 'employee_id,note,note,,output_name\nnv 1,"gặp Lỡm Vân,\n""0312000111""", ,x,y\n,,,,\n',
        "staff.csv": "\ufeffemployee_id,full_name,address\nNV2,Trẹm Hoẽ,1 ngõ Sỡm\nNV1,Lỡm Vân,2 ngõ Sỡm\n",
        "ragged.csv": "a,b\n1,2\n3,4,Lỡm Vân\n",
        "nobody.csv": "full_name,address\n",
        "single.csv": 'a\nx\n""\ny\n',
        "zero.csv": "",
        "_notes.txt": "Trẹm Hoẽ\n",
        "ca trực.log": "Trẹm Hoẽ 192.0.2.7\r\n\r\nxong\r\n",
        "mail.eml": "Trẹm Hoẽ\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    return tmp_path / "in"


def run_anonymize(tmp_path, *patterns, policy=EXAMPLE_POLICY, aliases="aliases"):
    folder_args = ["--output", f"{tmp_path}/out", "--aliases", f"{tmp_path}/{aliases}"]
    return main(
        ["anonymize", *map(str, patterns), "--policy", str(policy), *folder_args]
    )


def read_anonymized_table(tmp_path, name):
    (content,) = read_anonymized_parts(tmp_path / "out", name)
    return list(csv.reader(content.splitlines(keepends=True)))


def test_anonymize_rejects_invalid_settings_before_writing(
    spark, tmp_path, exports, monkeypatch, capsys
):
    (tmp_path / "bad.json").write_text('{"columns": {"a": {"method": "shuffle"}}}')
    monkeypatch.delenv(SECRET_VARIABLE, raising=False)
    assert run_anonymize(tmp_path, exports) == ExitCode.BAD_INPUT
    monkeypatch.setenv(SECRET_VARIABLE, SECRET)
    assert (
        run_anonymize(tmp_path, exports, policy=tmp_path / "bad.json")
        == ExitCode.BAD_INPUT
    )
    assert run_anonymize(tmp_path, exports, aliases="out/aliases") == ExitCode.BAD_INPUT
    stderr = capsys.readouterr().err
    assert all(
        fragment in stderr
        for fragment in (SECRET_VARIABLE, "shuffle", "outside the output folder")
    )
    assert not (tmp_path / "out").exists()


def test_anonymize_continues_numbering_from_imported_aliases(
    spark, tmp_path, monkeypatch, capsys
):
    def import_aliases(name, *entries):
        (tmp_path / name).write_text(
            "\n".join(["prefix,key,number,spelling", *entries])
        )
        return main(
            ["adopt-aliases", f"{tmp_path}/{name}", "--aliases", f"{tmp_path}/aliases"]
        )

    assert import_aliases("saved.csv", "Agent,LỠMVÂN,41,Lỡm Vân") == ExitCode.OK
    assert (
        import_aliases("clash.csv", "Agent,TRẸMHOẼ,41,Trẹm Hoẽ") == ExitCode.BAD_INPUT
    )
    assert "1 alias(es) two keys" in capsys.readouterr().err
    monkeypatch.setenv(SECRET_VARIABLE, SECRET)
    (tmp_path / "staff.csv").write_text("full_name,remark\nTrẹm Hoẽ,thay Lỡm Vân\n")
    assert run_anonymize(tmp_path, tmp_path / "staff.csv") == ExitCode.OK
    assert read_anonymized_table(tmp_path, "staff_anon.csv")[1:] == [
        ["Agent_042", "thay Agent_041"]
    ]


def test_edited_draft_policy_is_preserved_and_usable(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("sdt\n0312000111\n")
    draft_path = tmp_path / "draft.json"
    suggest_args = ["suggest-policy", f"{tmp_path}/a.csv", "--output", str(draft_path)]
    assert main(suggest_args) == ExitCode.OK
    draft_path.write_text(
        draft_path.read_text().replace('"keep_last": 3', '"keep_last": 1')
    )
    assert main(suggest_args) == ExitCode.BAD_INPUT
    monkeypatch.setenv(SECRET_VARIABLE, SECRET)
    assert run_anonymize(tmp_path, tmp_path / "a.csv", policy=draft_path) == ExitCode.OK
    assert read_anonymized_table(tmp_path, "a_anon.csv") == [["sdt"], ["*********1"]]


def test_load_a_table_and_save_a_report(spark, tmp_path, capsys):
    (tmp_path / "punches.csv").write_text(
        "ma_nv,thoi_diem_quet,thiet_bi\nNV1,2025-03-18 08:00:00,a\nNV1,2025-03-18 08:01:00,b\n"
    )
    load_args = [
        "load",
        f"{tmp_path}/punches.csv",
        "--table",
        "clock_punches",
        "--tables",
        str(tmp_path),
    ]
    assert [main(load_args), main(load_args)] == [ExitCode.OK, ExitCode.OK]
    assert spark.read.parquet(f"{tmp_path}/clock_punches.parquet").count() == 2

    report_args = [
        "report",
        "collapse_double_punches",
        "--tables",
        str(tmp_path),
        "--save",
        f"{tmp_path}/saved",
    ]
    assert main(report_args) == ExitCode.OK
    assert values(spark.read.parquet(f"{tmp_path}/saved")) == [
        ("NV1", at("18 08:00"), at("18 08:01"), 2)
    ]
    assert (
        main(["report", "call_volume", "--tables", str(tmp_path)]) == ExitCode.BAD_INPUT
    )
    assert "call_log.parquet" in capsys.readouterr().err
    assert (
        main(["report", "monthly_attendance_close", "--tables", str(tmp_path)])
        == ExitCode.BAD_INPUT
    )
    assert "needs --output" in capsys.readouterr().err


def test_incremental_load_appends_new_day_and_continues_row_ids(spark, tmp_path):
    for day_of_month in (18, 19):
        write_csv(
            tmp_path / "in" / f"call_log_2025-03-{day_of_month}.csv",
            make_call_records([{}]),
        )
        assert (
            main(
                [
                    "load",
                    f"{tmp_path}/in",
                    "--table",
                    "call_log",
                    "--tables",
                    str(tmp_path),
                ]
            )
            == ExitCode.OK
        )
    assert values(
        read_table(spark, str(tmp_path), "call_log"), "row_id", "file_date"
    ) == [(1, day(18)), (2, day(19))]
