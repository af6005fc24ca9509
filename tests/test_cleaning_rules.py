"""Edge cases for each cleaning rule and validation check, applied as overrides to a default call record."""

import unicodedata
from dataclasses import replace

import pytest

from callfloor.errors import InputError
from callfloor.operators.calls.dedup import Lineage, deduplicate_calls, rejected_records
from callfloor.operators.calls.lookups import (
    agent_lookup,
    calendar_lookup,
    night_cutoff,
    outcome_lookup,
)
from callfloor.operators.calls.rules import flag_out_of_hours, parse_calls
from tests.support import INBOUND_CALL, at, call_log, day, make_df, values

NO_RULE_PREFIX = "CHUA-CO-QT:"
BAD_TIME = {
    "started_at": None,
    "shift_date": None,
    "rule_tags": f"{NO_RULE_PREFIX}thoi_diem_sai_dinh_dang",
}
BAD_WAIT = {
    "wait_s": None,
    "aht_eligible": False,
    "rule_tags": f"{NO_RULE_PREFIX}thoi_luong_khong_phai_so_nguyen",
}

# Each case is (overrides for the default call, expected values after cleaning). The invalid values are synthetic.
CASES = [
    (
        {},
        {
            "rule_tags": "",
            "aht_eligible": True,
            "employee_id": "NV1",
            "outcome_l1": "Liên hệ được",
        },
    ),
    (
        {"started_raw": "2025-03-18T01:30:00Z"},
        {"started_at": at("18 08:30"), "call_hour": 8, "rule_tags": "QT-02"},
    ),
    (
        {"started_raw": "2025-03-18T19:00:00Z\t"},
        {
            "call_date": day(19),
            "shift_date": day(18),
            "date_moved": True,
            "rule_tags": "QT-02;QT-07;QT-10",
        },
    ),
    (
        {**INBOUND_CALL, "started_raw": "\u00a02025-03-30 02:30:00"},
        {"started_at": at("30 02:30"), "call_hour": 2},
    ),
    *[
        ({"started_raw": text}, BAD_TIME)
        for text in (
            None,
            "2025-02-29T10:00:00Z",
            "2025-03-18 10:00:60",
            "2025-03-18T10:00:00",
            "0000-01-01 10:00:00",
        )
    ],
    (
        {"parent_call_id": " CG000001"},
        {"is_transfer_leg": True, "aht_eligible": True, "rule_tags": "QT-03"},
    ),
    ({"parent_call_id": "\u00a0"}, {"is_transfer_leg": False}),
    ({"talk_s": "0"}, {"rule_tags": "QT-04", "aht_eligible": False}),
    (
        {"talk_s": "0", "status": "NO_ANSWER", "note": None},
        {"rule_tags": "", "outcome_l2": "Không ai nhấc"},
    ),
    ({"talk_s": "-4"}, {"talk_s": 0, "rule_tags": "QT-05", "aht_eligible": False}),
    ({"acw_s": "-40"}, {"acw_s": 0, "rule_tags": "QT-05", "aht_eligible": True}),
    ({"wait_s": "-3"}, {"wait_s": 0, "rule_tags": "QT-05"}),
    (
        {"wait_s": "-0.0"},
        {"wait_s": 0, "rule_tags": f"{NO_RULE_PREFIX}thoi_gian_cho_bang_0"},
    ),
    *[
        ({"wait_s": text}, {"wait_s": 60})
        for text in ("60.0", "\t+60 ", "6e1", "600E-1", "60.", "0000000000060")
    ],
    ({"hold_s": "999999999"}, {"hold_s": 999_999_999}),
    *[
        ({"wait_s": text}, BAD_WAIT)
        for text in (
            "",
            "1.5",
            "NaN",
            "60d",
            "1,200",
            "1e9",
            "-1e999",
            "６０",
            ".",
            "60.0000000000000000001",
            "1e-400",
        )
    ],
    ({"talk_s": "7200"}, {"rule_tags": "", "aht_eligible": True}),
    (
        {"talk_s": "7201"},
        {
            "talk_s": 7201,
            "rule_tags": "QT-06",
            "is_stuck_line": True,
            "aht_eligible": False,
        },
    ),
    (
        {**INBOUND_CALL, "started_raw": "2025-03-19 05:59:59"},
        {"shift_date": day(18), "rule_tags": "QT-07"},
    ),
    (
        {**INBOUND_CALL, "started_raw": "2025-03-19 06:00:00"},
        {"shift_date": day(19), "rule_tags": ""},
    ),
    (
        {**INBOUND_CALL, "started_raw": "2025-03-18 23:58:22"},
        {"shift_date": day(18), "rule_tags": "QT-07"},
    ),
    ({**INBOUND_CALL, "started_raw": "2025-03-18 23:58:21"}, {"rule_tags": ""}),
    (
        {"agent_raw": "ext\u00a02"},
        {"agent_code": "EXT2", "employee_id": "NV2", "rule_tags": "QT-08:DINH_DANG"},
    ),
    ({"agent_raw": "EXT3"}, {"employee_id": "NV3", "rule_tags": "QT-08:NOI_DE_XUAT"}),
    ({"agent_raw": "EXT4"}, {"employee_id": "", "rule_tags": "QT-08:NGOAI_DS"}),
    (
        {"agent_raw": "EXT9"},
        {
            "aht_eligible": True,
            "rule_tags": f"QT-08:NGOAI_DS;{NO_RULE_PREFIX}ma_agent_la",
        },
    ),
    (
        {"agent_raw": " "},
        {"aht_eligible": False, "rule_tags": "QT-08:DINH_DANG;QT-09:GAN_CO"},
    ),
    (
        {
            **INBOUND_CALL,
            "agent_raw": None,
            "status": "ABANDONED",
            "talk_s": "0",
            "note": "(trống)",
        },
        {"outcome_l1": "Bỏ máy", "rule_tags": "QT-09:HOP_LE"},
    ),
    *[
        ({"started_raw": f"2025-03-{time}"}, {"rule_tags": ""})
        for time in ("18 08:00:00", "22 20:59:59")
    ],
    *[
        ({"started_raw": f"2025-03-{time}"}, {"rule_tags": "QT-10"})
        for time in ("18 07:59:59", "18 21:00:00", "23 10:00:00")
    ],
    (
        {"note": unicodedata.normalize("NFD", " đã ký hồ sơ")},
        {"outcome_l2": "Thành công", "rule_tags": ""},
    ),
    (
        {"note": "số lỗi", "status": "FAILED", "talk_s": "0"},
        {"outcome_l2": "Số không dùng được"},
    ),
    ({"note": "rồi"}, {"outcome_l2": "Chưa xác định", "rule_tags": ""}),
    (
        {"note": "Rồi"},
        {
            "outcome_l2": "Chưa xác định",
            "rule_tags": f"{NO_RULE_PREFIX}ghi_chu_chua_co_mapping",
        },
    ),
    ({"call_id": "CG123456\n"}, {"rule_tags": f"{NO_RULE_PREFIX}ma_cuoc_goi_sai_mau"}),
    ({"call_id": "CG１２３４５６７"}, {"rule_tags": ""}),
    ({"direction": "out"}, {"rule_tags": f"{NO_RULE_PREFIX}huong_la"}),
    (
        {"project": "ZZ"},
        {
            "rule_tags": f"{NO_RULE_PREFIX}huong_hang_doi_du_an_khong_khop;{NO_RULE_PREFIX}du_an_la"
        },
    ),
    (
        {"status": "ANSWERED", "note": "xong"},
        {"rule_tags": f"{NO_RULE_PREFIX}trang_thai_khong_thuoc_huong"},
    ),
    (
        {"customer_id": "KH1234"},
        {"rule_tags": f"{NO_RULE_PREFIX}ma_khach_hang_sai_mau"},
    ),
    (
        {"status": "NO_ANSWER", "note": ""},
        {"rule_tags": f"{NO_RULE_PREFIX}dam_giu_khi_khong_ket_noi"},
    ),
]


def test_deduplication_keeps_first_record_per_call_id_and_file(spark, either_join):
    duplicate = {"call_id": "CG000001", "parent_call_id": None}
    non_duplicates = [
        {"call_id": "CG000001 "},
        {**duplicate, "site_id": 2},
        {"call_id": ""},
        {"call_id": ""},
        {"call_id": None},
    ]
    raw_df = call_log(
        spark,
        {},
        duplicate,
        {**duplicate, "note": "khác"},
        *non_duplicates,
        {"call_id": " "},
        {"call_id": " "},
    )
    assert values(deduplicate_calls(raw_df), "row_id") == [1, 4, 5, 6, 7, 8, 9]
    assert values(
        rejected_records(raw_df), "row_id", "record_no", "kept_position", "differs"
    ) == [
        (2, 3, 1, False),
        (3, 4, 1, True),
        (10, 10, 9, False),
    ]


def test_deduplicates_across_files(spark):
    raw_df = call_log(spark, {}, {"call_id": "CG000001", "file_date": day(19)})
    assert values(deduplicate_calls(raw_df, Lineage((), "row_id")), "row_id") == [1]


def test_opening_hours_may_wrap_around_midnight_and_sunday(spark):
    calendar = calendar_lookup(
        make_df(
            spark,
            "projects",
            [{"project": "TS-BH", "open_hours": "22:00-6:00, T7 – CN"}],
        )
    )
    times = ["22 23:00:00", "23 05:59:59", "23 06:00:00", "24 01:00:00"]
    calls_df = parse_calls(
        call_log(spark, *[{"started_raw": f"2025-03-{time}"} for time in times])
    )
    flags = values(
        flag_out_of_hours(calls_df, calendar),
        "wrong_time",
        "wrong_weekday",
        order="row_id",
    )
    assert flags == [(False, False), (False, False), (True, False), (False, True)]


def test_night_cutoff_is_zero_without_overnight_shifts(spark):
    assert (
        night_cutoff(
            make_df(spark, "shift_catalog", [("DAY", "08:00", "17:00", 60, "Không")])
        )
        == 0
    )


def test_lookups_reject_duplicate_keys_after_normalization(spark):
    with pytest.raises(InputError, match="crosswalk.*EXT1"):
        agent_lookup(
            make_df(spark, "agent_crosswalk", [("EXT1", "NV1"), ("ext 1", "NV2")])
        )
    with pytest.raises(InputError, match="outcome map"):
        outcome_lookup(
            make_df(
                spark,
                "outcome_map",
                [
                    ("rồi", "BUSY", "a"),
                    (unicodedata.normalize("NFD", "rồi "), "BUSY ", "b"),
                ],
            )
        )
