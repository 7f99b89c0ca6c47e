"""Edge-case tests for the reports, using small tables and hand-computed expected rows."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from dropgate.queries import QUERIES
from tests.support.tables import (
    DAY,
    GOOD_FILE,
    HEADER,
    LISTING,
    NOON,
    RECORD,
    as_bytes,
    write_tables,
)

PASS = "validated-files/pass/"
FAIL = "validated-files/fail/"
COLUMN_NAMES = HEADER.lower().split(",")
NULL_NAME_AND_ADDRESS = {"name": None, "address": None}
INVALID_VALUES = {"guest_limit": "many"}
SENDER = "good.csv"


def day(n):
    return DAY + timedelta(days=n)


def row_on_day(n, **overrides):
    return {"batch_date": day(n), **overrides}


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def input_key(name, n=0):
    return f"input/{day(n):%d%m%Y}/{name}"


def make_raw_listings(*overrides):
    return {
        "raw_listings": [
            {**LISTING, "row_id": n, **row} for n, row in enumerate(overrides)
        ]
    }


def make_drop_files(*rows):
    """Build drop_files rows from (object key, body, optional arrival in minutes after noon) tuples."""
    return {
        "drop_files": [
            (key, minutes_after_noon(sum(delay)), as_bytes(body))
            for key, body, *delay in rows
        ]
    }


def make_expiration_rows(*date_strings, **overrides):
    return [
        {"expiration_date": date_string, **overrides} for date_string in date_strings
    ]


STORAGE_TABLES = {
    "job_runs": [
        *[(1, "site", PASS, "01022026", " a.csv,,B.csv,a.csv", minutes_after_noon(0))]
        * 2,
        (2, "site", PASS, "1022026", "a.csv", minutes_after_noon(9)),
        (3, "site", FAIL, "01022026", "z.csv", minutes_after_noon(9)),
    ],
    "zone_objects": [
        (f"{PASS}01022026/a.csv", "site", 1, minutes_after_noon(0)),
        (f"{PASS}01022026/sub/b.csv", "site", 2, minutes_after_noon(-1)),
        (f"{PASS}01022026/late.csv", "site", 4, minutes_after_noon(1)),
        (f"{PASS}01022026/c.CSV", "site", 8, minutes_after_noon(1)),
        (f"{PASS}01022026/a.csv", "other", 16, minutes_after_noon(0)),
    ],
}
MONTH_FIRST_ROWS = make_expiration_rows(
    "12/25/2025", "12/26/2025", "25/12/2025", "03/04/2025", "04/04/2025"
)

# Maps each query name to (input tables, expected rows, optional filter on the rows to compare).
CASES = {
    "file_check_matrix": (
        make_drop_files(
            (input_key("a.txt"), f"{GOOD_FILE}\ninn\n ,\t\n"),
            (input_key("b.csv"), ""),
            (input_key("c.csv"), b"\xff"),
            (input_key("d.csv"), "name,NAME,address\na,b,c"),
        ),
        [
            (input_key("a.txt"), False, True, 5, True, True, 1),
            (input_key("b.csv"), True, True, 0, False, False, None),
            (input_key("c.csv"), True, False, None, None, None, None),
            (input_key("d.csv"), True, True, 2, True, False, None),
        ],
    ),
    "duplicate_records": (
        make_raw_listings(
            {"x": None}, {"x": ""}, {"x": None}, row_on_day(1, x=None), {"x": None}
        ),
        [(row_id, DAY, SENDER, 0, 3, "Duplicate record") for row_id in (2, 4)],
    ),
    "designed_run_status": (
        make_raw_listings(
            {},
            {},
            {"guest_limit": " +4 "},
            *make_expiration_rows("1/2/2025", " ", "30/02/2025"),
            row_on_day(1, **INVALID_VALUES),
        ),
        [(DAY, "Pass", 6, 3, 3), (day(1), "Fail", 1, 0, 1)],
    ),
    "header_diagnosis": (
        make_drop_files(
            (
                input_key("a.csv"),
                HEADER.replace("Name", "_name").replace("Y", " x") + f"\n{RECORD}",
            ),
            (input_key("b.csv"), f"\n{GOOD_FILE}"),
        ),
        [
            (input_key("a.csv"), 9, ["name", "y"], [" name"], ["x"]),
            (input_key("b.csv"), 0, sorted(COLUMN_NAMES), [], []),
        ],
    ),
    "header_drift": (
        make_drop_files(
            (input_key("a.csv"), "A_b,c\n1"),
            (input_key("a.csv", 1), '"a B", C\n1'),
            (input_key("a.csv", 2), "only a header"),
            (input_key("a.csv", 3), "c,a b\n1"),
            (input_key("a.csv", 4), "c,c,a b\n1"),
        ),
        [
            (
                input_key("a.csv", 3),
                "a.csv",
                input_key("a.csv", 1),
                "reordered",
                ["c", "a b"],
                ["a b", "c"],
            ),
            (
                input_key("a.csv", 4),
                "a.csv",
                input_key("a.csv", 3),
                "changed",
                ["c", "c", "a b"],
                ["c", "a b"],
            ),
        ],
    ),
    "route_collisions": (
        make_drop_files(
            *[(input_key(n), GOOD_FILE) for n in ("a.csv", "Z/a.csv", "A.csv")],
            (input_key("x/a.csv"), ""),
        ),
        [
            (
                f"{PASS}01022026/a.csv",
                2,
                [input_key("Z/a.csv"), input_key("a.csv")],
                1,
                input_key("a.csv"),
            )
        ],
    ),
    "resent_files": (
        make_drop_files(
            ("x/b", "1", 0),
            ("y/b", "1", 0),
            ("a", "1", 1),
            ("c", "1\n"),
            ("d", ""),
            ("e", ""),
        ),
        [("y/b", "x/b", 1, 3, True), ("a", "x/b", 1, 3, False)],
    ),
    "late_files": (
        make_drop_files(
            (input_key("a.csv"), GOOD_FILE, 719),
            (input_key("b.csv"), f"{GOOD_FILE}\n,\n", 720),
            (input_key("c.txt"), GOOD_FILE, 3 * 1440),
            (input_key("early.csv", 1), GOOD_FILE),
        ),
        [(DAY, 3, 2, 1, 2, 3, True), (day(1), 1, 0, 0, 0, 0, False)],
    ),
    "refused_senders": (
        make_drop_files(
            *[
                (input_key("a.csv", n), body)
                for n, body in enumerate(["x\n1", "", GOOD_FILE, "x\n1", ""])
            ],
            (input_key("b.csv"), ""),
            (input_key("sub/b.csv"), GOOD_FILE, 1),
        ),
        [
            ("a.csv", 5, 4, "Empty file or no data rows", 2, 2, day(2)),
            ("b.csv", 2, 1, "Empty file or no data rows", 1, 0, DAY),
        ],
    ),
    "ragged_files": (
        make_drop_files(
            (input_key("a.csv"), f"{GOOD_FILE}inn\n{RECORD},,lost\n{HEADER}"),
            (input_key("b.csv"), GOOD_FILE),
        ),
        [(input_key("a.csv"), DAY, 4, 1, 1, 1, 1)],
    ),
    "manifest_reconciliation": (
        STORAGE_TABLES,
        [
            (1, "Pass", 2, 2, ["B.csv"], ["b.csv"]),
            (2, "Fail", 1, 0, ["a.csv"], []),
            (3, "Fail", 1, 0, ["z.csv"], []),
        ],
    ),
    "manifest_differences": (
        STORAGE_TABLES,
        [
            ("site", "01022026", "B.csv", "missing"),
            ("site", "1022026", "a.csv", "missing"),
            ("site", "01022026", "b.csv", "extra"),
            ("site", "01022026", "late.csv", "extra"),
            ("other", "01022026", "a.csv", "extra"),
        ],
    ),
    "stale_folders": (
        STORAGE_TABLES,
        [
            ("site", "01022026", minutes_after_noon(0), 1, 4, minutes_after_noon(1)),
            ("other", "01022026", None, 1, 16, minutes_after_noon(0)),
        ],
    ),
    "load_completeness": (
        STORAGE_TABLES
        | make_raw_listings(
            {"file_name": "a.csv"},
            {"file_name": "a.csv", **INVALID_VALUES},
            {"file_name": "b.csv"},
        ),
        [
            ("01022026", "a.csv", 2, 17, 2, "ok"),
            ("01022026", "b.csv", 0, 0, 1, "not_stored"),
            ("01022026", "late.csv", 1, 4, 0, "not_loaded"),
        ],
    ),
    "rule_violations": (
        make_raw_listings(
            {**NULL_NAME_AND_ADDRESS, "name": "", "guest_limit": ""},
            {"file_name": "b"},
            {**NULL_NAME_AND_ADDRESS, **INVALID_VALUES},
        ),
        [(DAY, False, False, False, 2, 2), (DAY, True, False, True, 1, 1)],
    ),
    "file_scorecard": (
        make_raw_listings(
            *[{}, {}, {}, {**NULL_NAME_AND_ADDRESS, **INVALID_VALUES}],
            {"file_name": "b", "bedroom_limit": "-", **INVALID_VALUES},
            {"file_name": "c"},
        ),
        [
            (DAY, SENDER, 4, 3, 1, 0, 0, 2, 0.25, 1),
            (DAY, "b", 1, 0, 0, 1, 0, 0, 1.0, 1),
            (DAY, "c", 1, 1, 0, 0, 0, 0, 0.0, 3),
        ],
    ),
    "reject_trend": (
        make_raw_listings(
            {},
            {},
            INVALID_VALUES,
            {"file_name": "B", **INVALID_VALUES},
            row_on_day(7),
            row_on_day(15),
        ),
        [
            (DAY, 4, 2, 0.5, None, "B"),
            (day(7), 1, 0, 0.0, 0.5, None),
            (day(15), 1, 0, 0.0, None, None),
        ],
    ),
    "top_rejected_values": (
        make_raw_listings(
            *[{"guest_limit": text} for text in "fedcbA"],
            row_on_day(2, guest_limit="f"),
            {**NULL_NAME_AND_ADDRESS, **INVALID_VALUES},
        ),
        [
            (SENDER, "Invalid Guest Limit", 1, "f", 2, DAY, day(2)),
            *[
                (SENDER, "Invalid Guest Limit", n, text, 1, DAY, DAY)
                for n, text in enumerate("Abcd", 2)
            ],
        ],
    ),
    "preset_comparison": (
        make_raw_listings(
            {},
            {},
            {"guest_limit": "+4"},
            {**NULL_NAME_AND_ADDRESS, "name": " "},
            *make_expiration_rows("2025-12-25"),
        ),
        [
            (SENDER, "Pass", "Pass", 1),
            (SENDER, "Pass", "Duplicate record", 1),
            (SENDER, "Invalid Guest Limit", "Pass", 1),
            (SENDER, "Pass", "Missing mandatory fields", 1),
            (SENDER, "Pass", "Invalid Expiration Date", 1),
        ],
    ),
    "default_fill_audit": (
        make_raw_listings(
            {"guest_limit": "2147483648", "location": "(29.95, east)", "x": "3650000"},
            {"guest_limit": None, "location": None},
            {"x": None, **INVALID_VALUES},
        ),
        [
            (SENDER, "guest_limit", 2, 1, 1, 1.0),
            (SENDER, "loc_latitude", 2, 1, 0, 0.5),
            (SENDER, "loc_longitude", 2, 1, 1, 1.0),
        ],
        "default_share > 0",
    ),
    "ambiguous_dates": (
        make_raw_listings(
            *MONTH_FIRST_ROWS,
            *make_expiration_rows(
                "12/25/2025", "25/12/2025", "03/04/2025", file_name="tie"
            ),
        ),
        [(DAY, SENDER, 1, 2, 1, "month_first", 1), (DAY, "tie", 1, 1, 1, "unknown", 0)],
    ),
    "date_corrections": (
        make_raw_listings(*MONTH_FIRST_ROWS),
        [
            (0, DAY, SENDER, "12/25/2025", date(2050, 12, 30), date(2025, 12, 25)),
            (1, DAY, SENDER, "12/26/2025", date(2050, 12, 30), date(2025, 12, 26)),
            (3, DAY, SENDER, "03/04/2025", date(2025, 4, 3), date(2025, 3, 4)),
        ],
    ),
    "coordinate_audit": (
        make_raw_listings(
            *[
                {"location": p}
                for p in ("35,-95", "?", "30", "-90,30", "91,0", "90,180")
            ]
        ),
        [
            (2, DAY, SENDER, 30.0, -90.07, "half_default"),
            (3, DAY, SENDER, -90.0, 30.0, "swapped"),
            (4, DAY, SENDER, 91.0, 0.0, "out_of_range"),
            (5, DAY, SENDER, 90.0, 180.0, "far"),
        ],
    ),
    "column_profile": (
        make_raw_listings(
            *[
                {"name": name, "x": None}
                for name in ("b", "b", "B", "B", "😀😀😀", "", " ", None)
            ]
        ),
        [("name", 8, 1, 2, 5, 0, 3, "B", 2), ("x", 8, 8, 0, 0, None, None, None, 0)],
        "column_name IN ('name', 'x')",
    ),
    "value_patterns": (
        make_raw_listings(
            {"x": "12 ft"},
            {"x": "012 M", "file_name": "b"},
            {"x": "é-1.5"},
            {"x": ""},
            {"x": None},
        ),
        [
            ("x", "9 a", 2, 2, "012 M"),
            ("x", "é-9.9", 1, 1, "é-1.5"),
            ("x", "", 1, 1, ""),
        ],
        "column_name = 'x'",
    ),
    "overdue_senders": (
        make_raw_listings(
            row_on_day(0),
            row_on_day(1),
            row_on_day(5),
            row_on_day(1, file_name="b"),
            row_on_day(3, file_name="b"),
            row_on_day(10, file_name="c"),
        ),
        [
            (SENDER, 3, day(5), 2.5, 4, 5, False),
            ("b", 2, day(3), 2.0, 2, 7, True),
            ("c", 1, day(10), None, None, 0, False),
        ],
    ),
    "volume_anomalies": (
        make_raw_listings(
            *[
                row_on_day(n)
                for n, size in enumerate([4, 4, 6, 2, 6, 1, 7])
                for _ in range(size)
            ]
        ),
        [
            (day(3), SENDER, 2, 4.0, "normal"),
            (day(4), SENDER, 6, 4.0, "normal"),
            (day(5), SENDER, 1, 4.0, "low"),
            (day(6), SENDER, 7, 4.0, "high"),
        ],
    ),
    "null_rate_drift": (
        make_raw_listings(
            *[row_on_day(0, x=None)] * 2 + [row_on_day(0)] * 8,
            *[row_on_day(1, x=None)] * 3
            + [row_on_day(1, x=None, y=None)] * 4
            + [row_on_day(1, y=" ")] * 3,
            *[row_on_day(2, type=None)] * 9,
        ),
        [(day(1), SENDER, "x", DAY, 0.7, 0.2)],
    ),
    "listing_history": (
        make_raw_listings(
            row_on_day(0, type="inn"),
            row_on_day(0),
            row_on_day(2, guest_limit="04"),
            row_on_day(3, type="Hotel"),
            row_on_day(4),
        ),
        [
            (SENDER, "1 elm st", 1, DAY, day(3), "hotel", 2, 4, date(2025, 12, 25), 2),
            (
                SENDER,
                "1 elm st",
                2,
                day(3),
                day(4),
                "Hotel",
                2,
                4,
                date(2025, 12, 25),
                1,
            ),
            (SENDER, "1 elm st", 3, day(4), None, "hotel", 2, 4, date(2025, 12, 25), 1),
        ],
    ),
    "delivery_changes": (
        make_raw_listings(
            row_on_day(0),
            row_on_day(1, address=" 1 ELM st", y=None, name="x"),
            row_on_day(2, address=" "),
            row_on_day(3),
        ),
        [
            (SENDER, day(1), "1 elm st", DAY, "changed", ["name", "y"]),
            (SENDER, day(2), "1 elm st", day(1), "removed", []),
            (SENDER, day(3), "1 elm st", day(2), "added", []),
        ],
    ),
    "reject_resolution": (
        make_raw_listings(
            INVALID_VALUES,
            {},
            row_on_day(2),
            row_on_day(2),
            row_on_day(2, **INVALID_VALUES),
            row_on_day(9, file_name="b"),
        ),
        [
            (0, SENDER, DAY, "1 elm st", 2, day(2), 2),
            (4, SENDER, day(2), "1 elm st", None, None, 7),
        ],
    ),
    "fill_from_history": (
        make_raw_listings(
            {"type": None},
            {"guest_limit": "6", "file_name": "b"},
            row_on_day(1, type=None, guest_limit=None),
        ),
        [
            (0, "1 elm st", "Default Value - B&B", 2, 4, 0),
            (2, "1 elm st", "hotel", 2, 6, 2),
        ],
    ),
    "permit_expiry": (
        make_raw_listings(
            row_on_day(-1),
            *make_expiration_rows(
                "31/01/2026", "01/02/2026", "03/03/2026", "04/03/2026", "soon"
            ),
        ),
        [
            (SENDER, "expired", 1, 4, day(-1)),
            (SENDER, "within_30_days", 2, 8, DAY),
            (SENDER, "later", 1, 4, day(31)),
            (SENDER, "unknown", 1, 4, None),
        ],
    ),
    "sender_conflicts": (
        make_raw_listings(
            *[row_on_day(-1, bedroom_limit="9"), {}, {"address": "2 oak"}],
            {"file_name": "b", "bedroom_limit": "", "guest_limit": "5"},
            {"file_name": "b", "address": "2 oak", "bedroom_limit": "02"},
        ),
        [("1 elm st", 2, 2, 2, 4, 5)],
    ),
    "daily_capacity": (
        make_raw_listings(
            *make_expiration_rows("01/02/2026", None, type=" Inn"),
            row_on_day(2, **INVALID_VALUES),
        ),
        [(DAY, "inn", 2, 4, 8), (day(1), "inn", 1, 2, 4)],
    ),
    "listing_density": (
        make_raw_listings(
            {"x": "9000", "y": "0"},
            {"x": "-1", "y": "0"},
            {"address": "b", "x": "999.9", "y": "1000"},
            {"address": "c", "x": "1000", "y": "0"},
            row_on_day(1, address="c", x="east"),
        ),
        [(-1, 0, 1, 2), (0, 1, 1, 3), (1, 0, 1, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently, since Spark overhead dominates on tables this small."""

    def run_query(name, data_dir):
        tables, _, *row_filter = CASES[name]
        df = QUERIES[name](spark, write_tables(data_dir, tables)).filter(
            "".join(row_filter) or "true"
        )
        return [tuple(row.values()) for row in df.toArrow().to_pylist()]

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_rows(results, name):
    actual = results[name].result()
    expected = CASES[name][1]
    assert [row for row in actual if row not in expected] == []
    assert [row for row in expected if row not in actual] == []
    assert len(actual) == len(expected)
