"""A small retail dataset in which nearly every row is an edge case.

All names, addresses and intentionally malformed files are synthetic. Values are sampled from short
lists of boundary values, so ties, nulls, duplicates and orphaned foreign keys often occur together.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from quayside import schemas

TICK = timedelta(microseconds=1)
BOUNDARIES = [
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 15),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10, 9),
    datetime(2025, 3, 10, 9, 0, 1),
    datetime(2025, 4, 1),
]
TIMES = [boundary + ticks * TICK for boundary in BOUNDARIES for ticks in (-1, 0, 1)]
DATES = [
    date(2023, 1, 31),
    *(
        date(2024, *month_day)
        for month_day in [(2, 29), (9, 30), (10, 1), (11, 30), (12, 1)]
    ),
]
NAMES = [None, "", " ", " Ona ", "\tGroß", "Туве", "😀" * 50, "x" * 51]
EMAILS = [
    None,
    "",
    "@",
    "＠",
    "plain",
    "a@x.example",
    " A@X.example ",
    "\ta@x.example",
    "É@x.example",
    "@" * 101,
]
EMAILS += ["A" + "x" * 100 + "@e.example", " " + "x" * 100 + " at e at at f"]
STATUSES = [
    None,
    "",
    "PLACED",
    "PLACED",
    "placed",
    "CANCELLED",
    "CANCELLED",
    " CANCELLED",
    "s" * 21,
]
PRICES = [Decimal(text) for text in ("0", "0.05", "-0.15", "19.99", "99999999.99")]
WAREHOUSES = [None, "", "shared", "shared", "shared", "SHARED"]
STATEMENTS = [
    None,
    "",
    "SELECT 1.5, 2,3,  4 FROM t1 WHERE a = 'it''s 5' AND É = -7e3",
    "select\t9.25, 0,0,  1\r\nfrom T1 where A = '' and É = -7e3 ",
    "SELECT 'never closed, 12",
    "SELECT 'closed'' and not, 12",
    "SELECT ?, 5 IN (" + ", ".join(["'x'"] * 20_000) + ")",
    "INSERT\nINTO b SELECT * FROM A JOIN from JOIN c",
    "create or replace table c clone B",
    "create table a as select * from c join a from",
    "create table from d",
    "insert into",
    "insert into e(x) select x from (select x from b) join c;",
    "explain insert into z select * from a",
]

CONTACT_FILE_NAMES = [
    "contacts1.csv",
    "my contacts5_csv.gz",
    "contacts3.csv.gz",
    "contacts6.csv",
    "Contacts1.csv",
    "_DONE",
    "_late/.contacts2.csv 10:30.bz2",
]
NUMBER_FIELDS = ["1", "2", "+2", "003", "-4", "5", "6", "9223372036854775807"]
BAD_NUMBER_FIELDS = ["", "NULL", " 1", "1.0", "9223372036854775808"]
TEXT_FIELDS = [
    "",
    "NULL",
    "null",
    "Null",
    " ",
    '"',
    "a\rb",
    "ß",
    "x" * 21,
    "😀" * 50,
    "x" * 101,
]
DATE_FIELDS = ["2024-02-29", "2024-02-29", "2025-01-01", "", "2023-02-29", "2024-1-1"]
PRICE_FIELDS = [
    "1",
    "0.005",
    "-0.005",
    "19.99",
    "99999999.994",
    "99999999.995",
    "",
    ".5",
]


class _EdgeCaseGenerator(random.Random):
    def ids(self, count: int) -> list[int]:
        return self.sample(range(-3, count + 5), count)

    def key(self, count: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randrange(-3, count + 5)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def customer(self, key: int) -> tuple:
        return (
            key,
            self.choice(NAMES),
            self.choice(NAMES),
            self.choice(EMAILS),
            self.choice([None, *DATES]),
        )

    def product(self, key: int) -> tuple:
        return (
            key,
            self.choice(NAMES),
            self.choice(NAMES[:3]),
            self.choice([None, *PRICES]),
        )

    def reply(self, key: int) -> tuple:
        status = self.choice([None, 500, *[200] * 6])
        body = self.choice([None, *[self.json_text()] * 9])
        return key, f"page {key % 7}", self.choice(TIMES[:3]), status, body

    def order(self, key: int) -> tuple:
        return key, self.key(40), self.choice(DATES), self.choice(STATUSES)

    def changes(self, rows: list[tuple]) -> list[tuple]:
        change_feed = []
        for index, row in enumerate(rows):
            action = self.choice(["INSERT", "INSERT", "DELETE"])
            event_time = self.choice(TIMES)
            delay = self.choice(
                [
                    timedelta(0),
                    timedelta(hours=1),
                    timedelta(hours=1) + TICK,
                    timedelta(days=60),
                ]
            )
            change_feed.append(
                (
                    index,
                    *row,
                    action,
                    self.random() < 0.5,
                    self.randrange(-1, 6),
                    event_time,
                    event_time + delay,
                )
            )
        return self.with_copies(change_feed)

    def delimited(
        self, delimiter: str, columns: list[list[str]], malformed_rate: float
    ) -> str:
        lines = [self.choice(["header", "header", ""])]
        for _ in range(self.randrange(8)):
            fields = [self.choice(values) for values in columns]
            if self.random() < malformed_rate:
                fields = self.choice(
                    [
                        fields[:-1],
                        [*fields, ""],
                        [self.choice(BAD_NUMBER_FIELDS), *fields[1:]],
                    ]
                )
            lines += [delimiter.join(fields)] * self.choice([1, 1, 2]) + self.choice(
                [[], [], [""], [" \t"]]
            )
        line_ending = self.choice(["\n", "\r\n"])
        return line_ending.join(lines) + self.choice(["", line_ending])

    def document(self) -> object:
        def sample_value(*typical: object) -> object:
            return self.choice(
                [*typical, *typical, None, 5, True, 2.5, {"b": ["é"], "a": None}, []]
            )

        fields = {
            "id": sample_value(1, 2, -3, 2**63, "1"),
            "name": sample_value('N "n"\n', {"last": sample_value("L")}),
            "email": sample_value(*EMAILS),
            "address": sample_value({"city": sample_value("C")}, {"City": "c"}),
            "company": sample_value({"name": sample_value("F")}),
            "phones": sample_value(
                [
                    sample_value(
                        {"kind": sample_value("cell"), "number": sample_value("+999 1")}
                    )
                    for _ in range(2)
                ]
            ),
        }
        return sample_value(
            *[{key: value for key, value in fields.items() if self.random() < 0.9}] * 9,
            "text",
        )

    def json_text(self) -> str:
        value = self.choice(
            [
                self.document(),
                *[[self.document() for _ in range(self.randrange(6))]] * 3,
            ]
        )
        text = json.dumps(
            value, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.choice(
            [*[text] * 6, f" \n{text}\n", f"[{text}", f"{text} x", "", "<html>"]
        )

    def log(self) -> str:
        def generate_event() -> dict:
            execution_id = self.randrange(3)
            execution_fields = {
                "executionId": execution_id,
                "time": self.randrange(10**12, 10**12 + 9000),
            }
            metrics = self.choice(
                [
                    {},
                    {
                        "Task Metrics": {
                            "Input Metrics": {"Bytes Read": self.randrange(99)}
                        }
                    },
                ]
            )
            properties = self.choice(
                [{}, *[{"spark.sql.execution.id": str(execution_id)}] * 3]
            )
            return self.choice(
                [
                    {"Event": "AApplicationStart", "App Name": self.choice(WAREHOUSES)},
                    {
                        "Event": "ASQLExecutionStart",
                        "description": self.choice(NAMES),
                        **execution_fields,
                    },
                    {
                        "Event": "ASQLExecutionEnd",
                        "errorMessage": self.choice(NAMES),
                        **execution_fields,
                    },
                    {
                        "Event": "AJobStart",
                        "Stage IDs": self.choices(range(3), k=2),
                        "Properties": properties,
                    },
                    {"Event": "ATaskEnd", "Stage ID": self.randrange(3), **metrics},
                    {"Event": "TaskEndless", "Stage ID": 0, **metrics},
                ]
            )

        return "\n".join(
            json.dumps(generate_event()) for _ in range(self.randrange(30))
        )[: self.choice([None, -1, -9])]

    def staged_files(self) -> list[tuple]:
        emails = [email or "" for email in EMAILS]
        cellphones = ["", "", "", "1", " 1"]
        contact_columns = [
            [*NUMBER_FIELDS, ""],
            TEXT_FIELDS,
            *[["x"]] * 2,
            emails,
            ["x"],
            cellphones,
            *[["", "007"]] * 3,
        ]
        price_columns = [NUMBER_FIELDS, TEXT_FIELDS, TEXT_FIELDS, PRICE_FIELDS]
        external_columns = [
            ["", "1", "01", "a", *map(str, range(40))],
            ["", "", "", "x"],
            *[["x"]] * 8,
        ]
        stages = {
            "contacts_csv": (
                CONTACT_FILE_NAMES,
                lambda: self.delimited("|", contact_columns, 0.1),
            ),
            "contacts_json": (
                ["contacts.json", "contacts.json", "old_contacts.json"],
                self.json_text,
            ),
            "engine_logs": (["app"], self.log),
            "ext_blob": (
                ["a b.csv", "a.csv", "a.CSV"],
                lambda: self.delimited("|", external_columns, 0),
            ),
            "ext_bucket": (
                ["a b.csv", "a.csv", "a.csv.gz"],
                lambda: self.delimited("|", external_columns, 0.1),
            ),
            "new_customers": (
                ["c"],
                lambda: self.delimited(
                    ",", [TEXT_FIELDS, TEXT_FIELDS, emails, DATE_FIELDS], 0.2
                ),
            ),
            "new_orders": (
                ["o"],
                lambda: self.delimited(
                    ",", [NUMBER_FIELDS, DATE_FIELDS, TEXT_FIELDS], 0.4
                ),
            ),
            "new_order_items": (
                ["i"],
                lambda: self.delimited(",", [*[NUMBER_FIELDS] * 3, PRICE_FIELDS], 0.2),
            ),
            "price_lists": (["p"], lambda: self.delimited(",", price_columns, 0.2)),
        }
        return [
            (
                f"{stage}/{self.choice('aZé～😀+%')}{index}/{self.choice(file_names)}",
                stage,
                self.choice(TIMES),
                generate_content(),
            )
            for stage, (file_names, generate_content) in stages.items()
            for index in range(30)
        ]

    def tables(self) -> dict[str, list[tuple]]:
        customers = [self.customer(key) for key in self.ids(40)]
        validated_columns = [
            None,
            "EMAIL",
            "email",
            "email",
            "extra",
            "id",
            "file_path",
            "line_total",
            "category",
        ]
        order_prices = [None, 1.005, -2.675, 0.1, 1e10, float("nan"), float("inf")]
        amounts = [None, *map(Decimal, ("0", "0.01", "1.25", "3.74", "5", "-2.5"))]
        return {
            "customers": customers,
            "products": [self.product(key) for key in self.ids(25)],
            "retail_orders": [self.order(key) for key in self.ids(80)],
            "order_items": self.with_copies(
                [
                    (
                        key,
                        self.key(80),
                        self.key(25),
                        self.choice([-1, 0, 1, 11, 12, 10**15]),
                        self.choice(PRICES),
                    )
                    for key in self.ids(250)
                ]
            ),
            "config_master": [
                (
                    key,
                    self.choice(
                        [None, "CUSTOMERS", "customers", "customers", "products"]
                    ),
                    self.choice(
                        [
                            None,
                            "Email",
                            "first_name",
                            "signup_date",
                            "extra",
                            "unit_price",
                            "category",
                        ]
                    ),
                    self.choice(
                        [None, "", "EXTRA", "email", "customer_id", "odd name.x"]
                    ),
                    self.choice([None, "trim", *["UPPER", "TRIM", "NONE"] * 3]),
                    self.choice([None, False, *[True] * 8]),
                )
                for key in self.ids(50)
            ],
            "validation_rules": [
                (
                    key,
                    self.choice(
                        [
                            None,
                            "Customers",
                            "customers",
                            "contacts",
                            "products",
                            "order_items",
                        ]
                    ),
                    self.choice(validated_columns),
                    self.choice([None, "not_null", *["NOT_NULL", "FORMAT_EMAIL"] * 4]),
                    self.choice([None, "PASS", "", "pass", "A", "B", "C"]),
                    self.choice([None, False, *[True] * 8]),
                )
                for key in self.ids(90)
            ],
            "customer_changes": self.changes(
                customers + [self.customer(self.key(40)) for _ in range(150)]
            ),
            "order_changes": self.changes(
                [self.order(self.key(80)) for _ in range(300)]
            ),
            "staged_files": self.staged_files(),
            "api_responses": [self.reply(key) for key in self.ids(60)],
            "query_history": [
                (
                    key,
                    self.choice(STATEMENTS),
                    self.choice(["FAILED", "success", *["SUCCESS"] * 5]),
                    self.choice(
                        [None, -1, 0, 1, 1000, 60_000, 60_000, self.randrange(500_000)]
                    ),
                    self.choice([None, 0, 1, self.randrange(10**12)]),
                    self.choice(WAREHOUSES),
                    self.choice(TIMES) + timedelta(minutes=self.randrange(-2, 5)),
                )
                for key in self.ids(400)
            ],
            "credit_usage": self.with_copies(
                [
                    (
                        key,
                        self.choice(WAREHOUSES),
                        self.choice(TIMES),
                        self.choice(amounts),
                    )
                    for key in self.ids(120)
                ]
            ),
            "customer": [
                (key, self.choice([None, 0, 1, 2, 3, 9])) for key in self.ids(20)
            ],
            "orders": [
                (key, self.choice([None, self.key(20)]), self.choice(order_prices))
                for key in self.ids(90)
            ],
            "nation": [(0, "A"), (1, "B"), (2, "B"), (3, "C")],
            "lineitem": [(1, None, 'a "quoted"\nnote'), (2, 5, None), (2, 5, None)],
        }


_DECLARED_TABLES = (
    *schemas.RETAIL_TABLES,
    schemas.MAPPING_RULES,
    schemas.VALIDATION_RULES,
    schemas.CUSTOMER_CHANGES,
    schemas.ORDER_CHANGES,
    schemas.STAGED_FILES,
    schemas.QUERY_HISTORY,
    schemas.CREDIT_USAGE,
)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    return _EdgeCaseGenerator(seed).tables()
