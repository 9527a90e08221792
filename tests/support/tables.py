"""Small test input tables. All names, addresses and documents are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import SCHEMAS, table_path

DATA_SETS = ["sample", "awkward", "empty"]

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}

NAMES = [
    "Ada",
    "ada",
    "Bo",
    " Bo ",
    "",
    "  ",
    "\t",
    "NULL",
    'Q"u,o\\te',
    "Two\nlines",
    "Çağ",
    "ß",
    "😀",
    "～",
    "${x}'",
]
GPA_VALUES = [
    Decimal(text)
    for text in "-1.00 0.00 0.50 1.00 2.00 2.50 2.70 3.00 3.30 3.50 3.65 3.70 3.80 4.00 9.99".split()
]
RAW_TEXTS = [
    *[
        "2004-02-29",
        "2003-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2004-2-9",
        "2004-02-29\n",
        "NULL",
    ],
    *[
        " 42 ",
        "+7",
        "-0.9",
        "-12.75",
        "1.",
        ".5",
        "1e3",
        "٣",
        "12\n",
        "9" * 18,
        "9" * 19,
        "",
        "-",
        " 555-01-02 ",
    ],
]
MALFORMED_JSON = [
    "",
    "null",
    "7",
    '"text"',
    '{"brand":"Cut',
    '{"user_id":1} x',
    '{"user_id":1}}',
    '["a"]]',
    "{'a':1}",
]
SPECS = [
    '{"brand":"Acme","ram":16,"storage":256,"screen":13.3,"5g":true,"chip":"x\\u00e9","color":"Red"}',
    ' { "storage" : 0 , "brand" : "acme", "ram": "16", "5g": "true", "cellular": false }\n',
    '{"brand":"A\\"B","ram":16.0,"storage":0.4,"warranty":null,"color":null,"notes":"v1.0, \\\\"}',
    '{"bundle":{"brand":"Inner","ram":2.0,"cellular":true},"Brand":"Upper","storage":-1.6e1}',
    '{"brand":404,"ram":null,"storage":"1TB","warranty":"18 months","screen":[1]}',
    '{"brand":"","ram":15.5,"storage":3}',
    '{"brand":"😀"}',
    '{"brand":"～"}',
    "{}",
    "[1,2]",
]
TAGS = [
    '["gaming","rgb","gaming"]',
    '["Gaming","rgb ",""]',
    '[7,null,"\\u0072gb",["gaming"],{"a":1}]',
    "[]",
    '{"a":"b"}',
]
PAYLOADS = [
    '{"user_id":%d,"page":"/a\\/b","referrer":null}',
    '{"user_id":%d,"total":1.005,"items":[1,null,[2]]}',
    '{"user_id":%d,"total":-0.125,"order_id":null,"items":"[1]"}',
    '{"user_id":%d,"total":"9.99","product_id":3,"quantity":2.0}',
    '{"user_id":%d,"total":2e2,"order_id":"5","page":7}',
    '{"user_id":%d,"total":null,"items":[]}',
    '{"user_id":%d,"total":12,"order_id":9}',
    '{"user_id":"%d","total":3}',
    '{"user_id":%d.0}',
    '{"context":{"user_id":%d,"total":1}}',
]


def write_table(data_dir: Path | str, name: str, rows: Sequence[Mapping]) -> None:
    """Append one Parquet file to a table's directory. Missing columns are written as null."""
    columns = re.findall(r"(\w+) (\S+?)(?:, |$)", SCHEMAS[name])
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores file names that start with an underscore, so a running stream never reads a partially written file.
    pq.write_table(pa.Table.from_pylist(list(rows), schema), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path | str, **tables: Sequence[Mapping]) -> str:
    """Write every input table to ``data_dir``. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        write_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


class EdgeCaseRowGenerator:
    """Generate rows with nulls, ties, unusual strings, orphaned keys, duplicates and one hot value per foreign key."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.departments = [1, 2, 3, -4, 5, 2**40]
        self.courses, self.students, self.employees = (
            self.ids(12),
            self.ids(200),
            self.ids(120),
        )
        self.customers, self.products, self.orders = (
            self.ids(90),
            self.ids(120),
            self.ids(800),
        )

    def ids(self, count: int) -> list[int]:
        return self.random.sample([*range(-5, count * 2), 2**33, 2**34], count)

    def pick(self, values: Sequence, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def link(self, parent_ids: Sequence[int], null_rate: float = 0.1) -> int | None:
        return self.pick(
            [parent_ids[0]] * (len(parent_ids) // 2)
            + list(parent_ids[:-1])
            + [777_777],
            null_rate,
        )

    def moment(self, null_rate: float = 0.1) -> datetime | None:
        days = [
            datetime(2024, 2, 29),
            datetime(2025, 3, 9),
            datetime(2025, 3, 31),
            datetime(2026, 1, 2),
        ]
        offsets = [
            timedelta(0),
            timedelta(hours=2, minutes=30),
            timedelta(microseconds=-1),
            timedelta(microseconds=7),
        ]
        return self.pick(
            [day + offset for day in days for offset in offsets], null_rate
        )

    def person(self) -> dict:
        emails = [
            f"{name}@x.example"
            for name in ["hot"] * 12 + ["HOT", " hot", "İ", "i", "a@b", *range(60)]
        ]
        names = {"first_name": self.pick(NAMES), "last_name": self.pick(NAMES)}
        return names | {"email": self.pick([*emails, "", "no"])}

    def grades(self) -> dict:
        random_gpa = Decimal(self.random.randrange(401)) / 100
        return {
            "gpa": self.pick([self.pick(GPA_VALUES), random_gpa], 0),
            "dept_id": self.link(self.departments),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return self.random.sample(
            rows + rows[::7] + rows[::21], len(rows + rows[::7] + rows[::21])
        )

    def university(self) -> dict[str, list[dict]]:
        pick = self.pick
        amounts = [
            Decimal("0.00"),
            Decimal("10.01"),
            Decimal("99.50"),
            Decimal("-3.00"),
        ]
        course_names = [
            "DataBases",
            "Algorithms for CALCULUS",
            "precalculus",
            "DATABAſE",
            "Art",
            "art",
            "",
        ]
        scores = [-1, 0, 45, 50, 55, 65, 75, 80, 85, 90, 100, 120]
        return {
            "department": [
                {"dept_id": key, "dept_name": pick(["Arts", "Maths|{x}"], 0)}
                | {"building": pick(NAMES), "budget": pick(amounts)}
                for key in self.departments
            ],
            "course": [
                {
                    "course_id": key,
                    "course_name": pick(course_names, 0),
                    "credits": pick([0, 1, 3, 3, 6, 7]),
                }
                | self.grades()
                for key in self.courses
            ],
            "student": [
                {"student_id": key, "birth_date": pick(RAW_TEXTS)}
                | self.person()
                | self.grades()
                for key in self.students
            ],
            "enrollment": [
                {
                    "enrollment_id": key,
                    "student_id": self.link(self.students, 0),
                    "course_id": self.link(self.courses, 0),
                    "semester": pick(["2024-Fall", "2025-Spring", "Fall 2024"]),
                    "enroll_date": pick(
                        [date(2023, 5, 1), date(2024, 12, 31), date(2025, 1, 1)]
                    ),
                    "grade": pick(["A", "A", "B", "F", "a", "A ", ""]),
                }
                | {name: pick(scores) for name in ("midterm", "final_exam", "project")}
                for key in self.ids(700)
            ],
            "employee": [
                {"emp_id": key, "manager_id": manager_id}
                | {
                    "job_title": pick(["Instructor", "instructor"]),
                    "salary": pick(amounts),
                }
                | self.person()
                | self.grades()
                for key, manager_id in self.reporting_lines().items()
            ],
            "student_change": self.redelivered(
                [self.statement(seq) for seq in self.ids(1200)]
            ),
        }

    def reporting_lines(self) -> dict[int, int | None]:
        emp_ids = self.employees
        fixed_managers = [
            None,
            777_777,
            emp_ids[2],
            emp_ids[4],
            emp_ids[5],
            emp_ids[3],
            None,
        ]
        random_managers = [
            self.pick([emp_ids[0], emp_ids[n - 1], *emp_ids[n - 7 : n]], 0)
            for n in range(len(fixed_managers), len(emp_ids))
        ]
        return dict(zip(emp_ids, fixed_managers + random_managers))

    def statement(self, seq: int) -> dict:
        txn_id = self.link(range(60), 0)
        ops = (
            ["INSERT"] * 14
            + ["UPDATE"] * 28
            + ["DELETE", "SAVEPOINT", "COMMIT"] * 5
            + ["ROLLBACK_TO"] * 2
        )
        log_entry = {
            "seq": seq,
            "txn_id": txn_id,
            "op": self.pick(ops + (["ROLLBACK"] if txn_id else ["update"]), 0),
            "savepoint_name": self.pick(["a", "b", "A"]),
            "student_id": self.link([*self.students[:30], *range(900, 920)]),
            "changed_at": self.moment(0),
        }
        return log_entry | self.person() | self.grades()

    def payload(self) -> str:
        return self.pick(
            [template % self.link(self.customers, 0) for template in PAYLOADS] * 3
            + MALFORMED_JSON,
            0,
        )

    def shop(self) -> dict[str, list[dict]]:
        pick = self.pick
        cents = [
            -1249,
            -50,
            0,
            1,
            5,
            15,
            1249,
            2999,
            3000,
            8000,
            10_010,
            20_000,
            50_005,
            10**11,
        ]
        event_types = ["purchase"] * 4 + [
            "page_view",
            "PAGE_VIEW",
            "beta/search",
            "",
            "7",
            "é 😀",
            "x" * 300,
            "a=b%*",
        ]
        product_names = [
            "The Night Shed",
            "tHEME",
            " the",
            "Straße",
            "😀" * 25,
            "",
            "KNIGHTED",
        ]
        return {
            "shop_customer": [
                {
                    "customer_id": key,
                    "phone": pick(RAW_TEXTS),
                    "city": pick(NAMES),
                    "created_at": self.moment(),
                }
                | {"balance_cents": pick(cents[:-1])}
                | self.person()
                for key in self.customers
            ],
            "shop_product": [
                {
                    "product_id": key,
                    "product_name": pick(product_names),
                    "category": pick(["Laptop", "laptop", "Mouse", "Novel"]),
                    "price_cents": pick(cents),
                    "stock_qty": pick([-1, 0, 4, 5, 49, 50]),
                    "is_active": pick([True, False]),
                    "created_at": pick(
                        [datetime(year, 12, 31, 23, 59) for year in range(2018, 2024)]
                    ),
                    "rating": pick([Decimal("1.00"), Decimal("4.50"), Decimal("4.51")]),
                    "votes": pick([-150, 0, 99, 250]),
                    "specs": pick(SPECS * 2 + MALFORMED_JSON),
                    "tags": pick(TAGS * 2 + MALFORMED_JSON),
                }
                for key in self.products
            ],
            "shop_order": [
                {
                    "order_id": key,
                    "customer_id": self.link(self.customers),
                    "order_date": self.moment(),
                }
                | {
                    "status": pick(
                        ["pending", "processing", "cancelled", "Cancelled ", "É"]
                    )
                }
                | {"total_cents": pick(cents)}
                for key in self.orders
            ],
            "order_item": self.redelivered(
                [
                    {
                        "item_id": key,
                        "order_id": self.link(self.orders, 0),
                        "product_id": self.link(self.products, 0),
                    }
                    | {"quantity": pick([-2, 0, 1, 1, 3]), "unit_price": pick(cents)}
                    for key in self.ids(900)
                ]
            ),
            "event_store": self.redelivered(
                [
                    {
                        "event_id": key,
                        "event_type": pick(event_types, 0),
                        "event_time": self.moment(0),
                    }
                    | {"payload": self.payload()}
                    for key in self.ids(500)
                ]
            ),
            "account_transfer": self.redelivered(
                [
                    {
                        "transfer_id": key,
                        "amount_cents": pick(cents),
                        "requested_at": self.moment(0),
                    }
                    | {
                        name: self.link(self.customers[:20], 0.03)
                        for name in ("from_account", "to_account")
                    }
                    for key in self.ids(700)
                ]
            ),
        }

    def wholesale(self) -> dict[str, list[dict]]:
        prices = [0.1, 2.5, -7.0, 1e6, float("nan"), float("inf"), float("-inf")]
        return {
            "region": [
                {"r_regionkey": key, "r_name": name}
                for key, name in enumerate(["NORTH", "SOUTH"])
            ],
            "nation": [
                {"n_nationkey": key, "n_regionkey": key % 3} for key in range(5)
            ],
            "customer": [
                {"c_custkey": key, "c_nationkey": self.link(range(5))}
                for key in range(20)
            ],
            "orders": [
                {"o_orderkey": key, "o_custkey": self.link(range(20))}
                | {"o_totalprice": self.pick(prices), "o_orderdate": self.moment()}
                for key in range(150)
            ],
        }


def write_edge_case_tables(data_dir: Path | str, seed: int = 1) -> str:
    generator = EdgeCaseRowGenerator(seed)
    return write_tables(
        data_dir, **generator.university(), **generator.shop(), **generator.wholesale()
    )
