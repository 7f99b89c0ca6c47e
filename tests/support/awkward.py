"""Input tables covering edge cases. All data, including the corrupted files, is synthetic.

Values are drawn from small pools so that ties, duplicates and boundary values are common. The data
is skewed: one sender, one address and one record each account for a large share of the rows.
"""

import csv
import io
from datetime import UTC, date, datetime, time, timedelta
from random import Random

from tests.support.tables import GOOD_FILE, HEADER, RECORD

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_LIMITS = ["2", "3", "02", "007", "0", "2147483647", "2147483648", "9" * 30, None, ""]
_INVALID_LIMITS = [
    " 3",
    "3\t",
    "+3",
    "-1",
    "3.0",
    "3.",
    "4.5",
    "two",
    " ",
    "2\n",
    "２",
    "+9" + "9" * 12,
]
_GRID_COORDINATES = [
    "100",
    "110.9",
    "124",
    "125",
    "126",
    "999",
    "1000",
    "2147483647.99",
    " 100 ",
    "+100",
]
_EDGE_CASE_GRID_COORDINATES = [
    "0",
    "-7.9",
    "-1001",
    ".5",
    "-.5",
    "5.",
    "1e3",
    "3,680",
    "2147483648",
    "",
    "-",
    None,
]
VALUE_POOLS = {
    "name": [
        *[
            "12 oak INN",
            " 12 oak",
            "1st street",
            "123",
            "o'neil-smith b&b",
            "two  gaps ",
            "\tt\t",
        ],
        *[
            "",
            " ",
            NO_BREAK_SPACE,
            "NULL",
            'the "inn", upstairs',
            "line\nbreak",
            "back\\",
            "#1",
        ],
        *[
            "ÉCOLE été",
            "уютный дом",
            "柳の宿 🌿",
            "٣ palms",
            "long " * 3_000,
            None,
            None,
            None,
        ],
    ],
    "address": [
        *["1 elm st"] * 8,
        *[
            "1 Elm St",
            " 1 ELM ST ",
            "1 elm st.",
            "2 elm st",
            "1 elm",
            "11 elm ct",
            "1 élm st",
            "7",
        ],
        *[
            "🌿 st",
            "柳 st",
            "9 oak ave",
            "9 oak av",
            "",
            "  ",
            "\t",
            NO_BREAK_SPACE,
            None,
            None,
        ],
    ],
    "type": [
        *["hotel", "Hotel", " hotel ", "guest HOUSE"],
        *["", " ", "Default Value - B&B", None, None],
    ],
    "bedroom_limit": _LIMITS * 5 + _INVALID_LIMITS,
    "guest_limit": _LIMITS * 5 + _INVALID_LIMITS,
    "expiration_date": [
        *[
            "03/04/2026",
            "3-4-2026",
            "03/03/2026",
            "25/12/2025",
            "12/25/2025",
            "05/02/2026",
        ],
        *[
            "12/02/2026",
            "14/03/2026",
            "15/03/2026",
            "30/12/2050",
            "29/02/2024",
            "29/02/2100",
        ],
        *["03/04/2026 12:00:00 AM", "2-5-2026 1:2:3 pm!", "03/04/2026 13:00:00 PM"],
        *[
            "12/25/2025 10:30",
            "12/25/2025 24:00",
            "12/25/2025 10:300",
            "12/25/2025 0:60",
        ],
        *["03/04/25", "1/1/1", "10/10/1582", "01/01/0000", "01/01/0001", "31/12/9999"],
        *["03/04/20261", "03/04-2026", " \t03/04/2026", "03/04/2026\n", "2026-04-03"],
        *["00/00/0000", "soon", "", " ", NO_BREAK_SPACE, None, None],
    ],
    "location": [
        *[
            "(29.9, -90.1)",
            "(-90.1, 29.9)",
            "(25, -95)",
            "(35.0, -85.0, 7)",
            "(29.95, -90.07)",
        ],
        *[
            "(29.5)",
            "(, -90)",
            "(0, 0)",
            "(91, 0)",
            "(0, -181)",
            "(NaN, 1)",
            "(1, -Infinity)",
        ],
        *[
            "(2.99e1,\n-9.01E+1)",
            "2(9.9), -90",
            "(29,9, -90,1)",
            "(.5, 5.)",
            "(1e999, 1e)",
        ],
        *["POINT (-90.1 29.9)", f"({NO_BREAK_SPACE}29, 1_0)", "()", "", None],
    ],
    "x": _GRID_COORDINATES * 3 + _EDGE_CASE_GRID_COORDINATES,
    "y": _GRID_COORDINATES * 3 + _EDGE_CASE_GRID_COORDINATES,
}

SENDERS = [
    *["hot.csv"] * 4,
    *[
        "a, north.csv",
        "100%+é.csv",
        "two.csv.csv",
        "Hot.csv",
        "_hidden.csv",
        "柳🌿.csv",
    ],
]
DAYS = [date(2025, 12, 31), *[date(2026, 2, day) for day in (1, 2, 3, 8, 9, 10, 12)]]
_BUCKETS = ["north", "north", "south"]
_HEADERS = [
    HEADER,
    HEADER,
    BOM + HEADER.lower().replace(" ", "_"),
    ",".join(f'"{NO_BREAK_SPACE}{name.upper()} "' for name in HEADER.split(",")),
]


def _random_timestamp(rng: Random, day: date) -> datetime:
    """Return a timestamp near a half-hour boundary, where streaming windows and gaps end."""
    half_hours = rng.choice([-49, -48, -1, 0, 1, 2, 3, 12, 47, 48, 200])
    offset = timedelta(
        minutes=30 * half_hours, microseconds=rng.choice([-1, 0, 0, 0, 1])
    )
    return datetime.combine(day, time(), UTC) + offset


def _values(rng: Random) -> dict[str, str | None]:
    return {name: rng.choice(pool) for name, pool in VALUE_POOLS.items()}


def raw_listings(rng: Random) -> list[dict]:
    records = [_values(rng) for _ in range(400)]
    rows = []
    for sender in SENDERS:
        for day in rng.sample(DAYS, rng.randint(1, len(DAYS))):
            metadata = {
                "batch_date": day,
                "file_name": sender,
                "landed_at": _random_timestamp(rng, day),
            }
            null_fields = dict.fromkeys(
                rng.sample(list(VALUE_POOLS), rng.choice([0, 0, 2]))
            )
            sampled = rng.choices(
                records + records[:1] * 100, k=rng.choice([1, 9, 10, 40])
            )
            rows += [{**metadata, **record, **null_fields} for record in sampled]
    only_rejects = {"batch_date": date(2026, 1, 20), "name": None, "address": None}
    limits = {"bedroom_limit": "1", "guest_limit": "1"}
    only_valid = {"batch_date": date(2026, 1, 5), "name": "a", **limits}
    only_repairable = {
        **only_valid,
        "batch_date": date(2026, 1, 6),
        "guest_limit": "+1",
    }
    rows += [
        {**rows[0], **overrides}
        for overrides in (only_rejects, only_valid, only_repairable)
    ]
    ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    return [{"row_id": row_id, **row} for row_id, row in zip(ids, rows)]


def _random_csv_body(rng: Random) -> str:
    column_order = rng.choice([list(range(9)), list(range(9)), rng.sample(range(9), 9)])
    header = rng.choice(_HEADERS)
    names = header.removeprefix(BOM).split(",")
    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    buffer.write(
        BOM * header.startswith(BOM)
        + ",".join(names[i] for i in column_order)
        + line_end
    )
    writer = csv.writer(
        buffer, lineterminator=line_end, quoting=rng.choice([0, 0, csv.QUOTE_ALL])
    )
    for _ in range(rng.choice([1, 3, 25])):
        values = list(_values(rng).values())
        field_count = rng.choice([9] * 8 + [0, 1, 5, 10])
        fields = [*[values[i] for i in column_order], "surplus"][:field_count]
        writer.writerows([fields] * rng.choice([1, 1, 1, 3]))
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


EDGE_CASE_BODIES = [
    b"",
    BOM.encode(),
    b"\n",
    b"\n\n",
    HEADER.encode(),
    f"{HEADER}\n\n".encode(),
    f"\n{GOOD_FILE}{RECORD}\n".encode(),
    f"{BOM}{BOM}{GOOD_FILE}".encode(),
    f"{HEADER},name,,\n{RECORD}\n".encode(),
    f"address,x,_name,name\n,1,2,{NO_BREAK_SPACE}\n\t,,,a\nb\n".encode(),
    GOOD_FILE.replace(",", ";").encode(),
    f'{HEADER}\n"",""\n \n\t,{NO_BREAK_SPACE}\nonly a name\n""\n'.encode(),
    f'{GOOD_FILE}{HEADER}\n12" inn,a"b\\,\n"cut off, in\nmid-field'.encode(),
    f'{HEADER}\n,\n,\n"oak inn"{RECORD.removeprefix("oak inn")}\n{RECORD}'.encode(),
    f"{HEADER}\nx,,,two\n".encode(),
    GOOD_FILE.replace("oak", "café").encode("latin-1"),
    f"{HEADER}é\n{RECORD}".encode("latin-1"),
    (BOM + GOOD_FILE.replace("oak", "🌿")).encode("utf-16-le"),
    (BOM + GOOD_FILE.replace("\n", "\r\n")).encode("utf-16-be"),
    (BOM + GOOD_FILE).encode("utf-16-le")[:-1],
    (BOM + GOOD_FILE).encode("utf-16-be") + b"\xd8\x00\x00a",
    b"\xff\xfe",
    GOOD_FILE.encode() + b"\xed\xa0\x80",
    GOOD_FILE.encode() + b"\xc0\xaf",
]


def drop_files(rng: Random) -> list[tuple]:
    bodies = {}
    pool = [_random_csv_body(rng).encode() for _ in range(40)] + [
        GOOD_FILE.encode()
    ] * 8
    for body in pool + EDGE_CASE_BODIES * 2:
        subfolder = rng.choice(["", "", "a/", "a/b/", f"upload {len(bodies)}/"])
        name = rng.choice([*SENDERS, *SENDERS, ".csv", "notes.txt", "UPPER.CSV"])
        bodies.setdefault(f"input/{rng.choice(DAYS):%d%m%Y}/{subfolder}{name}", body)
    invalid_folders = [
        "input/31022026/",
        "input/01010000/",
        "input/1022026/",
        "input/",
        "x/01022026/",
        "",
    ]
    bodies |= {f"{folder}hot.csv": GOOD_FILE.encode() for folder in invalid_folders}
    bodies |= {
        "input/15012026/": b"",
        "input/01022026/a/": b"x",
        "input/16012026/bad.csv": b"",
    }
    bodies |= {"input/17012026/rejects.csv": f"{HEADER}\nx,,,two\n".encode()}
    bodies |= {f"input/18012026/{'long name ' * 40}.csv": GOOD_FILE.encode()}
    return [
        (key, _random_timestamp(rng, rng.choice(DAYS)), body)
        for key, body in bodies.items()
    ]


def drop_versions(rng: Random) -> list[tuple]:
    files = drop_files(rng)
    hot_keys = ["input/01022026/hot.csv", "input/01022026/a/hot.csv"]
    keys = [key for key, _, _ in files[::2]] + hot_keys * 9
    bodies = [body for _, _, body in files] + [None] * 20
    changes = [
        (rng.choice(keys), _random_timestamp(rng, DAYS[0]), rng.choice(bodies))
        for _ in range(200)
    ]
    noon = datetime.combine(DAYS[0], time(12), UTC)
    changes += [("input/19012026/gone.csv", noon, GOOD_FILE.encode())]
    changes += [("input/19012026/gone.csv", noon + timedelta(hours=1), None)]
    ids = rng.sample(range(-len(changes), len(changes)), len(changes))
    return [(version_id, *change) for version_id, change in zip(ids, changes)]


def _folder(rng: Random, day: date) -> str:
    return rng.choice([f"{day:%d%m%Y}"] * 6 + [f"{day:%d%m%Y}".lstrip("0"), "soon", ""])


def zone_objects(rng: Random) -> list[tuple]:
    objects = {
        ("north", key): DAYS[0]
        for key in ("loose.csv", "validated-files/pass/loose.csv")
    }
    for _ in range(250):
        day, zone = rng.choice(DAYS), rng.choice(["pass"] * 4 + ["fail"])
        name = rng.choice(["", "", "", "sub/"]) + rng.choice(
            [*SENDERS, "a.txt", "A.CSV", ""]
        )
        key = f"validated-files/{zone}/{_folder(rng, day)}/{name}"
        objects[rng.choice(_BUCKETS), key] = day
    return [
        (key, bucket, rng.choice([0, 10, 2**40]), _random_timestamp(rng, day))
        for (bucket, key), day in objects.items()
    ]


def job_runs(rng: Random) -> list[tuple]:
    prefixes = ["validated-files/pass/"] * 6 + [
        "validated-files/fail/",
        "validated-files/",
        "",
    ]
    names = [
        *SENDERS,
        " hot.csv\t",
        f"{NO_BREAK_SPACE}Hot.csv",
        "",
        " ",
        "no.csv",
        "sub/hot.csv",
    ]
    runs = []
    for run_id in range(60):
        day = rng.choice(DAYS)
        prefix = rng.choice(prefixes)
        folder = _folder(rng, day) if prefix.endswith(("pass/", "fail/")) else "pass"
        manifest = (
            ",".join(rng.choices(names, k=rng.randint(0, 5))) if run_id % 9 else None
        )
        run = (
            run_id,
            rng.choice(_BUCKETS),
            prefix,
            folder,
            manifest,
            _random_timestamp(rng, day),
        )
        runs += [run] * rng.choice([1, 1, 1, 3])
    return runs


def generate_tables(seed: int) -> dict[str, list]:
    generators = (raw_listings, drop_files, zone_objects, job_runs, drop_versions)
    return {generate.__name__: generate(Random(seed)) for generate in generators}
