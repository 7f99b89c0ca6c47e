"""Test the file validation gate on hand-written files. The corrupted files are synthetic."""

from datetime import date

from dropgate.feeds.accounts import ACCOUNTS_FEED
from dropgate.feeds.listings import LISTINGS_FEED
from dropgate.operators import gate
from dropgate.operators.inventory import (
    file_inventory,
    get_latest_batch_date,
    select_batch,
)
from dropgate.operators.manifests import summarize_manifest, parse_manifest
from dropgate.operators.records import scan_csv_files
from tests.support.awkward import BOM
from tests.support.tables import (
    GOOD_FILE,
    HEADER,
    RECORD,
    make_dataframe,
    make_landing_zone,
)

FOLDER = "input/01022026/"
NO_DATA = "Empty file or no data rows"
NO_CONTENT = "Missing mandatory fields"

FILE_CASES = {
    "good.csv": (GOOD_FILE, None),
    "sub/_hidden.csv": (GOOD_FILE.rstrip(), None),
    "bom_snake.csv": (f"{BOM}{HEADER.lower().replace(' ', '_')}\r\n{RECORD}\r\n", None),
    "bom_quoted.csv": (BOM + GOOD_FILE.replace("Name", '" NAME"'), None),
    "reordered.csv": (GOOD_FILE.replace("Name,Address", "Address,Name"), None),
    "one_good_row.csv": (HEADER + "\n, ,x" * 5_000 + "\n,1 elm st", None),
    "notes.txt": (GOOD_FILE, "Invalid file format"),
    "UPPER.CSV": (b"\xff", "Invalid file format"),
    "latin1.csv": (GOOD_FILE.encode() + b"\xe9", "Invalid encoding"),
    "zero.csv": (b"", NO_DATA),
    "header_only.csv": (f"{HEADER}\n", NO_DATA),
    "one_long_record.csv": (
        f'"{GOOD_FILE}'.replace('"(', "(").replace(')"', ")"),
        NO_DATA,
    ),
    "leading_blank.csv": (f"\n{GOOD_FILE}", "Header mismatch"),
    "missing_column.csv": (GOOD_FILE.replace(",Y", ""), "Header mismatch"),
    "extra_column.csv": (GOOD_FILE.replace(",Y", ",Y,Owner"), "Header mismatch"),
    "repeated_name.csv": (GOOD_FILE.replace(",Y", ",Y,Name"), "Header mismatch"),
    "header_blank.csv": (f"{HEADER}\n\n", NO_CONTENT),
    "all_blank.csv": (f'{HEADER}\n ,\t,hotel\n"","\n"\n', NO_CONTENT),
    "short_rows.csv": (f"{HEADER}\noak inn\nelm inn\n", NO_CONTENT),
}


def test_each_file_reports_first_failed_check(spark):
    objects_df = make_landing_zone(
        spark, {FOLDER + name: body for name, (body, _) in FILE_CASES.items()}
    )
    ledger = {
        row.object_key: row
        for row in gate.build_ledger_rows(objects_df, LISTINGS_FEED).collect()
    }
    assert {key: row.reason for key, row in ledger.items()} == {
        FOLDER + name: reason for name, (_, reason) in FILE_CASES.items()
    }
    nested = ledger[FOLDER + "sub/_hidden.csv"]
    rejected = ledger[FOLDER + "zero.csv"]
    assert (nested.status, nested.dest_key) == (
        "Pass",
        "validated-files/pass/01022026/_hidden.csv",
    )
    assert (rejected.status, rejected.dest_key) == (
        "Fail",
        "validated-files/fail/01022026/zero.csv",
    )


def test_header_and_content_checks_use_feed_config(spark):
    bodies = {
        "a.csv": "balance,segment,name\n,x,",
        "b.csv": "name,segment,balance\n,,5",
    }
    objects_df = make_landing_zone(
        spark, {FOLDER + name: body for name, body in bodies.items()}
    )
    ledger_df = gate.build_ledger_rows(objects_df, ACCOUNTS_FEED).select(
        "file_name", "reason"
    )
    assert dict(ledger_df.collect()) == {"a.csv": None, "b.csv": NO_CONTENT}


def test_each_file_is_parsed_using_its_own_header(spark):
    reversed_csv = (
        ",".join(reversed(HEADER.split(",")))
        + '\n9,8,,,,,"",NULL,"a ""b""\nc",extra\n\n9'
    )
    objects_df = make_landing_zone(
        spark, {FOLDER + "a.csv": GOOD_FILE, FOLDER + "b.csv": reversed_csv}
    )
    records_df = scan_csv_files(
        gate.get_accepted_files(objects_df, LISTINGS_FEED), LISTINGS_FEED
    )
    assert set(
        records_df.select("file_name", "name", "address", "type", "x", "y").collect()
    ) == {
        ("a.csv", "oak inn", "1 elm st", "hotel", "3680000", "530000"),
        ("b.csv", 'a "b"\nc', "NULL", None, "8", "9"),
        ("b.csv", None, None, None, None, "9"),
    }


def test_only_valid_date_folders_get_a_batch_date(spark):
    invalid_keys = [
        "input/31022026/a",
        "input/1022026/a",
        "input/010220266/a",
        "xinput/01022026/a",
    ]
    invalid_keys += ["input/01022026", "a"]
    keys = ["input/29022024/x/a", "input/01022026/a", "input/02022026/", *invalid_keys]
    objects_df = make_landing_zone(spark, dict.fromkeys(keys, b""))
    assert dict(
        file_inventory(objects_df).select("object_key", "batch_date").collect()
    ) == {
        "input/29022024/x/a": date(2024, 2, 29),
        "input/01022026/a": date(2026, 2, 1),
        **dict.fromkeys(invalid_keys),
    }
    assert get_latest_batch_date(objects_df) == date(2026, 2, 1)
    assert select_batch(objects_df, date(2024, 2, 29)).count() == 1


def test_every_batch_gets_a_validation_status(spark):
    bodies = {
        FOLDER + name: GOOD_FILE for name in ("b.csv", "a, 1.csv", "x/b.csv", "c.txt")
    }
    objects_df = make_landing_zone(
        spark, {**bodies, "input/02022026/": b"", "input/03022026/a.csv": b""}
    )
    batches_df = gate.build_batch_verdicts(
        gate.build_ledger_rows(objects_df, LISTINGS_FEED)
    )
    assert sorted(
        batches_df.select("date_folder", "status", "reason", "files").collect()
    ) == [
        ("01022026", "Pass", None, ["a, 1.csv", "b.csv", "b.csv"]),
        ("02022026", "Fail", "No input files", []),
        ("03022026", "Fail", "No files passed validation", []),
    ]


def test_manifests_are_compared_as_sets(spark):
    runs_df = make_dataframe(
        spark, "run int, files string", [(1, " a.csv\t,,a.csv,c.csv"), (2, None)]
    )
    files_df = make_dataframe(
        spark, "run int, file_name string", [(1, "a.csv"), (1, "b.csv"), (2, "a.csv")]
    )
    assert sorted(
        summarize_manifest(parse_manifest(runs_df), files_df, ["run"]).collect()
    ) == [
        (1, 2, 2, ["c.csv"], ["b.csv"]),
        (2, 0, 1, [], ["a.csv"]),
    ]
