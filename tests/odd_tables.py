"""Small input tables covering edge cases: nulls, duplicates, hot keys, ties, negative ids and unusual strings.

All names, phone numbers, URLs and malformed CSV lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SPLITS = ["train", "train", "test"]

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
BUSINESS_TYPES = [
    "cafe",
    "cafe",
    "cafe",
    "Cafe",
    " cafe",
    "",
    None,
    "NA",
    "NA_Val",
    "～",
    "\U0001f31f",
    "gym",
    "gym",
]
COMPANY_NAMES = [
    'A "B", C',
    " pad ",
    "",
    "NA",
    None,
    "two\nlines",
    "cr\rlf\r\nend",
    "back\\",
    '"',
    "#1",
    "é" * 3000,
    "nul\0l",
]
WEBSITES = [
    None,
    "",
    "com",
    "xcom",
    "magnet.example.com",
    "HTTPS://A.EXAMPLE.ORG:80/x.net",
    "shop.netcom",
    "a.test?q=b.com",
    "x1://a.example.com",
    "a.example.com\n",
]
PHONES = [
    "3105550100",
    "3105550101",
    "0925550102",
    "(31) 5550103",
    "+1 5550104",
    "50",
    "6465550105",
]
CONTACTS = ["general line", "other", "manager", "owner", "owner", "Owner", "", None]
COUNTS = [None, None, 0, 0, 1, 7, 7, 250, -1, -5, 2**31 - 1]
WORDS = [
    "Data",
    "data",
    "DATA,",
    "sales",
    "Lead",
    "of",
    "nurse",
    "ÉTÉ",
    "a b",
    "\U0001f31f" * 2,
    "\U0001f31f" * 3,
]

HEADER = "LeadID,CompanyName,TypeOfBusiness,FacebookLikes,TwitterFollowers,Website,PhoneNumber,Contact"
CSV_FILES = {
    "a_train.csv": [
        f"{HEADER},Sale",
        '1,"A ""B"", C",cafe,007,-0,NA,0925550102,owner,TRUE',
        '1,"A ""B"", C",cafe,007,-0,NA,0925550102,owner,TRUE',
        '"2","","NA","3",,"""NA""", 310 ,"""","FALSE"',
        '-9223372036854775808,"' + 'x"",' * 20_000 + '",,2147483647,,,,,',
        "",
        " ",
        f"{HEADER},Sale",
        '3,a"b,,,,,,,',
        '3,"open,,,,,,,',
        '3,"a"b,,,,,,,',
        "3,,,,,,,",
        "3,,,,,,,,,",
        "NA,,,,,,,,",
        "9223372036854775808,,,,,,,,",
        "+3,,,,,,,,",
        "٣,,,,,,,,",
        "3,,,2147483648,,,,,",
        "3,,,, 4,,,,",
        "3,,,12.5,,,,,yes",
        "3,,,,,,,,true",
    ],
    "b_test.csv": [
        ",".join(f'"{name}"' for name in HEADER.split(",")),
        "4,TRUE,TRUE,1.5,,,3105550100,x",
        "5,1,,2,,,0,",
    ],
    "c_test.csv": [HEADER],
}

LEAD_DETAILS = {
    "company_name": (COMPANY_NAMES, pa.string()),
    "type_of_business": (BUSINESS_TYPES + [f"rare {n}" for n in range(8)], pa.string()),
    "facebook_likes": (COUNTS, pa.int32()),
    "twitter_followers": (COUNTS, pa.int32()),
    "website": (WEBSITES, pa.string()),
    "phone_number": (PHONES, pa.string()),
    "contact": (CONTACTS, pa.string()),
    "sale": ([True, True, False, False, False, None], pa.bool_()),
}


def _drawn(id_col: str, size: int, **columns: tuple[list, pa.DataType]) -> pa.Table:
    """Build a table with unique ids, some negative, and column values sampled from the given choices."""
    rng = random.Random(id_col)
    ids = pa.array(rng.sample(range(-size, 2 * size), size), pa.int64())
    arrays = {
        name: pa.array(rng.choices(values, k=size), dtype)
        for name, (values, dtype) in columns.items()
    }
    return pa.table({id_col: ids, **arrays})


def _with_duplicates(table: pa.Table) -> pa.Table:
    return pa.concat_tables([table, table.slice(3, 9), *[table.slice(0, 1)] * 40])


def make_edge_case_tables() -> dict[str, pa.Table]:
    rng = random.Random(1)
    split = (SPLITS, pa.string())
    times = (
        [
            datetime(2025, 3, 1, 23, 59, 59, 999999) + timedelta(hours=9 * n)
            for n in range(7)
        ],
        pa.timestamp("us"),
    )
    lines = [
        (name, line_no, text)
        for name, texts in CSV_FILES.items()
        for line_no, text in enumerate(texts, 1)
    ]
    titles = [
        rng.choice([" ", "  ", "\t", "\n", "\x0b"]).join(rng.choices(WORDS, k=n % 5))
        for n in range(60)
    ]
    long_title = " ".join(f"term{n}" for n in range(400))
    coordinate = (
        [0.0] * 30 + [-0.0, 0.5, -0.5, 1e6, None] + [n / 8 for n in range(-8, 9)],
        pa.float64(),
    )
    measurement = ([1.4, 1.4, 3.0, 5.1, 51.0, None], pa.float64())
    flag = ([True, False] * 8 + [None], pa.bool_())
    vectors = [[float(rng.randint(-2, 2)) for _ in range(64)] for _ in range(60)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 63,
        [None] + [0.0] * 63,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ]
    return {
        "leads": _with_duplicates(_drawn("lead_id", 120, split=split, **LEAD_DETAILS)),
        "lead_updates": _with_duplicates(
            _drawn(
                "update_id",
                90,
                lead_id=([7] * 20 + list(range(-20, 20)), pa.int64()),
                changed_at=times,
                received_at=times,
                **{
                    **LEAD_DETAILS,
                    "phone_number": ([*PHONES, "9995550106"], pa.string()),
                },
            )
        ),
        "lead_csv_lines": pa.table(
            [list(range(len(lines))), *map(list, zip(*lines))],
            ["line_id", "file_name", "line_no", "line_text"],
        ),
        "incomes": _drawn(
            "person_id",
            200,
            split=split,
            country_id=([1, 1, 2, None], pa.int64()),
            region_id=([*range(-3, 30), None], pa.int64()),
            city_id=([1] * 40 + [*range(2, 80), None, None, 2**62], pa.int64()),
            income=(
                [rng.uniform(-1e3, 9e4) for _ in range(300)] + [None] * 20 + [0.0, 1e9],
                pa.float64(),
            ),
        ),
        "job_titles": _drawn(
            "title_id",
            150,
            job_title=([*titles, None, None, long_title, long_title], pa.string()),
            job_category=(
                ["care", "care", "Care", "sales", "～", "\U0001f31f", None, "", "NA"],
                pa.string(),
            ),
        ),
        "dart_throws": _drawn(
            "throw_id",
            900,
            split=split,
            x_coord=coordinate,
            y_coord=coordinate,
            competitor=(["Ana", "Ana", "ana", "Bo", "", None], pa.string()),
        ),
        "flowers": _drawn(
            "flower_id",
            80,
            split=split,
            sepal_length=measurement,
            sepal_width=measurement,
            petal_length=measurement,
            petal_width=measurement,
            species=(
                ["setosa", "setosa", "virginica", "Setosa", " setosa", "hybrid", None],
                pa.string(),
            ),
        ),
        "games": _drawn(
            "game_id",
            90,
            split=split,
            opponent=(BUSINESS_TYPES + [f"team {n}" for n in range(20)], pa.string()),
            opp_rank=([1, 2, 16, 32, None], pa.int32()),
            at_home=flag,
            expert1_pred_win=flag,
            expert2_pred_win=flag,
            won=flag,
        ),
        "embeddings": _drawn(
            "vec_id",
            160,
            embedding=(
                vectors + vectors[:1] * 30 + invalid_vectors,
                pa.list_(pa.float32()),
            ),
            label=([0, 1, 2, 3, None], pa.int32()),
        ),
    }


def write_edge_case_tables(output_dir: Path) -> None:
    for name, table in make_edge_case_tables().items():
        pq.write_table(table, output_dir / f"{name}.parquet")
