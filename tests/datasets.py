"""Input tables for the tests. All people, places and malformed text are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from churnsift.sources.schemas import INPUT_SCHEMAS

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in INPUT_SCHEMAS.items()} | {
    "events": pa.schema(
        {
            "event_id": pa.int64(),
            "ts": pa.timestamp("us"),
            "user_id": pa.int64(),
            "event_type": pa.string(),
            "value": pa.float64(),
        }
    ),
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_quantity": pa.float64(),
            "l_extendedprice": pa.float64(),
            "l_discount": pa.float64(),
            "l_tax": pa.float64(),
            "l_returnflag": pa.string(),
        }
    ),
}

EXAMPLE_CUSTOMERS = [
    ("C1", "18", "M", "Alder", "2021-01-01", "Pro", 1),
    ("C2", "24.9", "F", "Alder", "2023-12-31", "Pro", 0),
    ("C3", "200", "M", "Birch", "2022-01-01", "Basic", 1),
    ("C4", None, None, None, "2024-01-01", None, 0),
    ("C5", "90", "UNKNOWN", "Birch", "2023-01-01", "Free", 1),
    ("C6", "n/a", "F", "Birch", "2024-01-02", "Free", 0),
    ("C7", "17", "M", "Alder", "2022-01-01", "Basic", 0),
    ("C8", "25", "F", "Cedar", "2022-01-01", "Basic", 0),
    ("C9", "-5", "M", "Cedar", "2022-01-01", "Pro", 0),
    ("C10", "91", "F", "Cedar", "2022-01-01", "Pro", 1),
]
EXAMPLE_TRANSACTIONS = [
    (1, "T1", "C1", "2022-01-01", 10.0, "Addon", "Web"),
    (2, "T2", "C1", "2022-01-31", 20.0, "Refund", "Web"),
    (3, "T3", "C2", "2022-03-31", 30.0, "Addon", "API"),
    (4, "T4", "C3", "2022-04-01", 40.0, "Addon", "Web"),
    (5, "T5", "C5", "2023-12-31", 50.01, "One-time", "Mobile"),
    (6, "T6", "C2", "2022-03-01", 0.0, "Addon", "Web"),
    (7, "T7", "C1", "2022-02-01", -50.0, "Refund", "Web"),
    (8, "T8", "C2", "2022-02-02", 999999.0, "Addon", "Web"),
    (9, "T9", "C4", "2022-04-30", None, None, "Offline"),
    (10, "T1", "C1", "2022-01-01", 10.0, "Addon", "Web"),
    (11, "T2", "C1", "2022-01-31", 25.0, "Refund", "Web"),
    (12, "T8", "C2", "2022-02-02", 35.0, "Addon", "Web"),
]

AGES = [
    *("18", "24", "24.9", "25", "34", "35", "44", "45", "54", "54.99", "55", "90"),
    *(
        " 42 ",
        "+31",
        "027",
        "4.5e1",
        "30.",
        ".3E2",
        "17.99",
        "90.01",
        "0",
        "120",
        "121",
        "-1",
    ),
    *(
        None,
        "",
        "NaN",
        "Infinity",
        "４２",
        "4_2",
        "42d",
        "0x2A",
        "42\n",
        "\t42",
        "42\xa0",
    ),
]
CITIES = [
    *(
        "Alder",
        "Alder",
        "alder",
        "Alder ",
        "Alder\xa0",
        "Bérch",
        "Bérch",
        "Unknown",
        "*",
    ),
    *(None, "", " ", 'Elm, "the old"', "Ａshford", "\U0001f332wood", "Long" * 300),
]
PLANS = ["Free", "Basic", "Pro", "Enterprise", "pro", "", None]
PRODUCTS = [
    "Subscription",
    "Addon",
    "Refund",
    "refund",
    "Unknown",
    "",
    ' a,"b" \\',
    "\\N",
    None,
]
CHANNELS = ["Web", "Mobile", "API", "web", ""]
AMOUNTS = [
    0.1,
    0.2,
    0.3,
    0.7,
    1.01,
    1.02,
    1.1,
    2.3,
    0.0,
    -0.0,
    -0.01,
    -900.0,
    1e9,
    None,
    math.nan,
]
DAYS = [
    *(
        "2021-12-31",
        "2022-01-01",
        "2022-01-31",
        "2022-03-03",
        "2022-10-15",
        "2023-01-10",
    ),
    *(
        "2023-07-04",
        "2023-07-05",
        "2023-09-30",
        "2023-10-01",
        "2023-10-02",
        "2023-10-03",
    ),
    *("2023-12-31", "2024-01-01", "2024-02-29"),
]
CSV_LINES = [
    "T1,C1,2024-01-05,10.50,Addon,Web",
    '"T2","C1","2024-01-05"," 1e2 ","a, ""b""","Web"',
    ' T3 , C1 , 2024-01-05 ,"12,50","",Web',
    'T4,C1,2024-02-29,NaN,"""",Web',
    'T5,C1,2024-01-05,.5,"' + 'x""' * 7000 + '",Web',
    "T6,C1,2023-02-29,1,Addon,Web",
    "T7,C1,2024-1-05,1,Addon,Web",
    "T8,C1,2024-01-05 10:00:00,1,Addon,Web",
    'T9," ",2024-01-05,1,Addon,Web',
    "T10,C1,,1,Addon,Web",
    "T11,C1,2024-01-05,1,Addon,",
    ",,,,,",
    "",
    "T12,C1,2024-01-05,1,Addon",
    "T13,C1,2024-01-05,1,Addon,Web,",
    "T14;C1;2024-01-05;1;Addon;Web",
    'T15,C1,2024-01-05,1,Ad"don,Web',
    'T16,C1,2024-01-05,1, "Addon",Web',
    'T17,C1,2024-01-05,1,"Addon"s,Web',
    'T18,C1,2024-01-05,1,Addon,"Web',
    '"' * 20001,
    "transaction_id,customer_id,txn_date,amount,product_type,channel",
]


def write(folder, **tables):
    """Write the given rows to ``folder`` as Parquet tables. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed=7):
    """Generate edge-case rows for every table.

    Keys are skewed: one customer ID and one transaction ID each account for about a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_id(prefix, n):
        return f"{prefix}{7 if rng.random() < 1 / 3 else rng.randrange(n)}"

    def random_date():
        uniform_date = date(2022, 6, 1) + timedelta(days=rng.randrange(600))
        return choice([choice(DAYS), uniform_date.isoformat()])

    def random_timestamp():
        return datetime(2024, 3, 1) + timedelta(
            hours=choice([0, 2.5, 12]) + 24 * rng.randrange(25),
            microseconds=choice([0, 0, 1]),
        )

    def make_profile():
        gender = choice(["M", "F", "UNKNOWN", "unknown", "Other", "", None])
        return (
            choice(AGES),
            gender,
            choice(CITIES),
            random_date(),
            choice(PLANS),
            choice([0, 0, 1]),
        )

    def make_transaction(num_ids, txn_date):
        amount = choice(
            [choice(AMOUNTS), rng.randrange(1000) / 100, rng.randrange(200) / 100]
        )
        return (
            skewed_id("T", num_ids),
            skewed_id("C", 130),
            txn_date,
            amount,
            choice(PRODUCTS),
            choice(CHANNELS),
        )

    def make_customer_import():
        signup_date = choice(
            ["2022-01-05"] * 5 + [" 2022-01-05 ", "2022-02-30", "2022-1-5", "", None]
        )
        churn_flag = choice(
            ["0"] * 6 + [" 0 ", "1", "1.0", "+1", "yes", "2", "9" * 11, None]
        )
        customer_id = choice(
            [f"C{rng.randrange(100, 220)}"] * 5 + [" C300 ", "C300", " ", None]
        )
        age = choice(["30", " 3e1"] * 9 + AGES)
        plan = choice(["Pro", " Pro"] * 4 + ["", None])
        return (
            customer_id,
            age,
            "Alder",
            signup_date,
            plan,
            churn_flag,
            choice([None, "two\nlines"]),
        )

    def make_event():
        event_type = choice(["view", "View", "", None])
        value = choice(AMOUNTS + [rng.randrange(5000) / 1000] * 9)
        return (
            rng.randrange(120),
            choice([random_timestamp(), None]),
            choice([1, 2, None]),
            event_type,
            value,
        )

    def make_line_item():
        quantity = choice([0.5, 1.0, 45.0, 46.0, None, math.nan])
        amounts = choice(AMOUNTS), choice(AMOUNTS), choice(AMOUNTS)
        return (
            rng.randrange(60),
            choice([1, 2, None]),
            quantity,
            *amounts,
            choice(["", "NaN", None]),
        )

    updates = [
        (3 * n, random_timestamp(), skewed_id("C", 140), *make_profile())
        for n in range(300)
    ]
    tables = {
        "raw_customers": [(f"C{n}", *make_profile()) for n in range(120)],
        "raw_transactions": [
            (2**33 + 5 * n, *make_transaction(4000, random_date())) for n in range(1500)
        ],
        "transaction_feed": [
            (
                n * n,
                random_timestamp(),
                *make_transaction(
                    8000, choice([random_date(), random_timestamp().date().isoformat()])
                ),
            )
            for n in range(600)
        ],
        "customer_updates": updates + rng.sample(updates, 30),
        "transaction_lines": [
            *((n, f"part{n % 3}.csv", line) for n, line in enumerate(CSV_LINES * 2)),
            (1000, "header only.csv", CSV_LINES[-1]),
        ],
        "customer_imports": [make_customer_import() for _ in range(300)],
        "product_changes": [
            *(
                (n, random_date(), choice(PRODUCTS + [None] * 3), "price")
                for n in range(14)
            ),
            (14, "2019-01-01", None, "terms"),
        ],
        "events": [make_event() for _ in range(300)],
        "lineitem": [make_line_item() for _ in range(200)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def make_tables_without_valid_values():
    """Return the edge-case tables with no valid ages, valid amounts or churn in the historical data."""
    tables = make_edge_case_tables()
    return tables | {
        "raw_customers": [
            (row[0], "n/a", *row[2:6], 0) for row in tables["raw_customers"]
        ],
        "raw_transactions": [
            (*row[:4], math.nan, *row[5:]) for row in tables["raw_transactions"]
        ],
        "events": [(*row[:4], None) for row in tables["events"]],
    }
