"""Reference implementations of the order-dependent jobs, processing statements sequentially in plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from tests.support.tables import read_rows

STUDENT_COLUMNS = ("student_id", "first_name", "last_name", "email", "gpa", "dept_id")
WRITABLE_COLUMNS = ("first_name", "last_name", "gpa")
Table = dict[int, dict]


def decimals_to_floats(*values: object) -> tuple:
    return tuple(
        float(value) if isinstance(value, Decimal) else value for value in values
    )


def deduplicate_and_sort(rows: Iterable[dict], key: str = "seq") -> list[dict]:
    return [row for _, row in sorted({row[key]: row for row in rows}.items())]


def read_students(data_dir: str) -> Table:
    return {row["student_id"]: row for row in read_rows(data_dir, "student")}


def table_to_tuples(table: Table) -> list[tuple]:
    return [
        decimals_to_floats(*(row[name] for name in STUDENT_COLUMNS))
        for row in table.values()
    ]


def read_committed_statements(data_dir: str) -> list[dict]:
    return filter_committed_statements(read_rows(data_dir, "student_change"))


def filter_committed_statements(log: Iterable[dict]) -> list[dict]:
    transactions = defaultdict(list)
    for row in deduplicate_and_sort(log):
        transactions[row["txn_id"]].append(row)
    committed = []
    for rows in transactions.values():
        pending, savepoints = [], {}
        for row in rows:
            if row["op"] == "SAVEPOINT" and row["savepoint_name"] is not None:
                savepoints[row["savepoint_name"]] = row["seq"]
            elif row["op"] == "ROLLBACK_TO" and row["savepoint_name"] in savepoints:
                pending = [
                    earlier
                    for earlier in pending
                    if earlier["seq"] < savepoints[row["savepoint_name"]]
                ]
            elif row["op"] in ("INSERT", "UPDATE", "DELETE"):
                pending.append(row)
        ops = {row["op"] for row in rows}
        if "COMMIT" in ops and "ROLLBACK" not in ops:
            committed += pending
    return deduplicate_and_sort(committed)


def apply_statements(
    table: Table,
    statements: Iterable[dict],
    allows: Callable[[dict, dict | None], bool],
    writable=WRITABLE_COLUMNS,
) -> list[tuple[dict, dict | None, dict | None]]:
    """Update ``table`` in place and return each applied statement with its before and after row images."""
    applied = []
    for statement in statements:
        key, op = statement["student_id"], statement["op"]
        old = table.get(key)
        if (
            key is None
            or (op == "INSERT") != (old is None)
            or not allows(statement, old)
        ):
            continue
        if op == "DELETE":
            del table[key]
        else:
            table[key] = (
                statement
                if op == "INSERT"
                else old | {name: statement[name] for name in writable}
            )
        applied.append((statement, old, table.get(key)))
    return applied


def is_gpa_out_of_range(gpa: Decimal | None) -> bool:
    return gpa is not None and not 0 <= gpa <= 4


def exceeds_max_gpa_drop(old: Decimal | None, new: Decimal | None) -> bool:
    return None not in (old, new) and old - new > Decimal("1.5")


def make_change_validator(data_dir: str) -> Callable[[dict, dict | None], bool]:
    departments = {row["dept_id"] for row in read_rows(data_dir, "department")}

    def is_valid_change(new: dict, old: dict | None) -> bool:
        if new["op"] == "DELETE":
            return True
        if None in (new["first_name"], new["last_name"]) or is_gpa_out_of_range(
            new["gpa"]
        ):
            return False
        if new["op"] == "UPDATE":
            return not exceeds_max_gpa_drop(old["gpa"], new["gpa"])
        return (
            new["email"] is not None
            and new["first_name"].strip(" ") != ""
            and new["dept_id"] in departments
        )

    return is_valid_change


def student_change_apply(data_dir: str) -> list[tuple]:
    table = read_students(data_dir)
    apply_statements(
        table, read_committed_statements(data_dir), make_change_validator(data_dir)
    )
    return table_to_tuples(table)


def apply_with_constraints(
    table: Table, enrollments: Iterable[dict], data_dir: str
) -> Table:
    is_valid_change = make_change_validator(data_dir)
    enrolled_ids = {row["student_id"] for row in enrollments}
    logged_ids = {row["student_id"] for row in read_rows(data_dir, "student_change")}
    max_id = max({*table, *enrolled_ids, *logged_ids} - {None}, default=0)
    statements = read_committed_statements(data_dir)
    for row in statements:
        if (
            row["op"] == "INSERT"
            and row["student_id"] is None
            and is_valid_change(row, None)
        ):
            row["student_id"] = max_id = max_id + 1

    def satisfies_constraints(new: dict, old: dict | None) -> bool:
        if new["op"] == "INSERT" and any(
            row["email"] == new["email"] for row in table.values()
        ):
            return False
        return is_valid_change(new, old) and not (
            new["op"] == "DELETE" and new["student_id"] in enrolled_ids
        )

    apply_statements(table, statements, satisfies_constraints)
    return table


def student_change_apply_strict(data_dir: str) -> list[tuple]:
    return table_to_tuples(
        apply_with_constraints(
            read_students(data_dir), read_rows(data_dir, "enrollment"), data_dir
        )
    )


def student_audit_log(data_dir: str) -> list[tuple]:
    def format_row(row: dict | None, with_department: bool = False) -> str | None:
        if row is None:
            return None
        first, last, gpa, dept = (
            "NULL" if row[name] is None else row[name]
            for name in (*WRITABLE_COLUMNS, "dept_id")
        )
        return (
            f"name={first} {last}"
            + (f", dept={dept}" if with_department else "")
            + f", gpa={gpa}"
        )

    applied = apply_statements(
        read_students(data_dir),
        read_committed_statements(data_dir),
        lambda new, old: True,
    )
    changes = [(row, old, new) for row, old, new in applied if old != new]
    return [
        (
            row["seq"],
            n,
            row["op"],
            row["student_id"],
            format_row(old),
            format_row(new, old is None),
            row["changed_at"],
        )
        for n, (row, old, new) in enumerate(changes, 1)
    ]


def recent_audit_entries(data_dir: str) -> list[tuple]:
    return [
        (log_id, op, key, new or old, ts)
        for _, log_id, op, key, old, new, ts in student_audit_log(data_dir)[-10:]
    ]


def gpa_update_guard(data_dir: str) -> list[tuple]:
    current_gpas = {key: row["gpa"] for key, row in read_students(data_dir).items()}
    results = []
    for row in deduplicate_and_sort(read_rows(data_dir, "student_change")):
        if row["op"] != "UPDATE":
            continue
        key, old, new = (
            row["student_id"],
            current_gpas.get(row["student_id"]),
            row["gpa"],
        )
        if key not in current_gpas:
            outcome = "no_student"
        elif is_gpa_out_of_range(new):
            outcome = "out_of_range"
        elif exceeds_max_gpa_drop(old, new):
            outcome = "drop_too_large"
        else:
            outcome, current_gpas[key] = "accepted", new
        results.append(decimals_to_floats(row["seq"], key, old, new, outcome))
    return results


def student_view_write_through(data_dir: str) -> list[tuple]:
    def is_valid_change(new: dict, old: dict | None) -> bool:
        has_required_names = new["op"] == "DELETE" or None not in (
            new["first_name"],
            new["last_name"],
        )
        return has_required_names and (old is None or old["dept_id"] is not None)

    statements = [
        row
        | {
            "email": f"{row['first_name']}.{row['last_name']}@university.example",
            "dept_id": 1,
            "gpa": Decimal(0),
        }
        for row in deduplicate_and_sort(read_rows(data_dir, "student_change"))
        if row["op"] in ("INSERT", "UPDATE", "DELETE")
    ]
    table = read_students(data_dir)
    apply_statements(
        table, statements, is_valid_change, writable=("first_name", "last_name")
    )
    return table_to_tuples(table)


def run_ledger(balances: dict[int, int], transfers: Iterable[tuple]) -> list[tuple]:
    """Update ``balances`` in place and return each transfer's ID, outcome and sender balance."""
    outcomes = []
    for transfer_id, sender, receiver, cents in transfers:
        if (
            (cents or 0) <= 0
            or sender == receiver
            or sender not in balances
            or receiver not in balances
        ):
            outcomes.append((transfer_id, "invalid", None))
        elif balances[sender] < cents:
            outcomes.append((transfer_id, "overdraft", balances[sender]))
        else:
            balances[sender] -= cents
            balances[receiver] += cents
            outcomes.append((transfer_id, "committed", balances[sender]))
    return outcomes


def read_ledger_inputs(data_dir: str) -> tuple[dict[int, int], list[tuple]]:
    customers = read_rows(data_dir, "shop_customer")
    balances = {
        row["customer_id"]: row["balance_cents"]
        for row in customers
        if row["balance_cents"] is not None
    }
    transfers = deduplicate_and_sort(
        read_rows(data_dir, "account_transfer"), "transfer_id"
    )
    return balances, [tuple(row.values())[:4] for row in transfers]


def transfer_ledger_replay(data_dir: str) -> list[tuple]:
    return run_ledger(*read_ledger_inputs(data_dir))


def account_closing_balances(data_dir: str) -> list[tuple]:
    opening, transfers = read_ledger_inputs(data_dir)
    closing = dict(opening)
    sent = defaultdict(int)
    received = defaultdict(int)
    for (_, sender, receiver, cents), (_, outcome, _) in zip(
        transfers, run_ledger(closing, transfers)
    ):
        if outcome == "committed":
            sent[sender] += cents
            received[receiver] += cents
    return [
        (key, opening[key], sent[key], received[key], closing[key]) for key in opening
    ]


def group_rows(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in columns)].append(row)
    return groups


def deduplicate_keep_first(rows: Iterable[dict], key: str, *unique: str) -> Table:
    return {
        first[key]: first
        for first, *_ in group_rows(deduplicate_and_sort(rows, key), *unique).values()
    }


def has_required_fields(row: dict, *extra_columns: str) -> bool:
    return all(
        row[name] is not None for name in ("first_name", "last_name", *extra_columns)
    )


def find_enrollment_violation(
    row: dict, students: Iterable[int], courses: Iterable[int]
) -> str | None:
    if row["semester"] is None:
        return "not_null"
    if row["grade"] not in (None, *"ABCDF"):
        return "check"
    return (
        None
        if row["student_id"] in students and row["course_id"] in courses
        else "foreign_key"
    )


def enrollment_atomic_registration(data_dir: str) -> list[tuple]:
    students = read_students(data_dir)
    courses = {row["course_id"] for row in read_rows(data_dir, "course")}
    enrollments = deduplicate_and_sort(
        read_rows(data_dir, "enrollment"), "enrollment_id"
    )
    courses_by_student = defaultdict(set)
    report = []
    for (student_id, semester), rows in group_rows(
        enrollments, "student_id", "semester"
    ).items():
        enrolled_courses = set(courses_by_student[student_id])
        outcome = ("committed", None, None)
        for row in rows:
            if violation := (
                "already_enrolled"
                if row["course_id"] in enrolled_courses
                else find_enrollment_violation(row, students, courses)
            ):
                outcome = ("aborted", row["enrollment_id"], violation)
                break
            enrolled_courses.add(row["course_id"])
        else:
            courses_by_student[student_id] = enrolled_courses
        report.append(
            (rows[0]["enrollment_id"], student_id, semester, len(rows), *outcome)
        )
    return report


def batch_of(row: dict) -> int:
    return 1 + sum(
        row["changed_at"].isoformat() >= f"2025-{month}-01" for month in (10, 11, 12)
    )


def replay_deliveries(table: Table, deliveries: Iterable[list[dict]]) -> list[tuple]:
    """Re-evaluate all received rows after each delivery, update ``table`` in place and return the audit log."""
    received, processed_seqs, entries = {}, set(), []
    for run, rows in enumerate(deliveries, 1):
        received = {row["seq"]: row | {"run": run} for row in rows} | received
        pending = [
            row
            for row in filter_committed_statements(received.values())
            if row["seq"] not in processed_seqs
        ]
        processed_seqs.update(row["seq"] for row in pending)
        for row, *images in apply_statements(table, pending, lambda new, old: True):
            statement = row["txn_id"], row["op"], row["student_id"], row["run"], run
            entries.append(
                decimals_to_floats(
                    row["seq"],
                    len(entries) + 1,
                    *statement,
                    *(image and image["gpa"] for image in images),
                )
            )
    return entries


def student_log_catch_up(data_dir: str) -> list[tuple]:
    log = read_rows(data_dir, "student_change")
    deliveries = [
        [row for row in log if batch_of(row) in batch_ids]
        for batch_ids in ([1], [2], [3, 1], [4, 2])
    ]
    return replay_deliveries(read_students(data_dir), deliveries)


def stream_log_catch_up(data_dir: str) -> list[tuple]:
    return replay_deliveries(
        read_students(data_dir), [read_rows(data_dir, "student_change")]
    )


def student_log_delivery(data_dir: str) -> list[tuple]:
    report = []
    for (txn_id,), rows in group_rows(
        deduplicate_and_sort(read_rows(data_dir, "student_change")), "txn_id"
    ).items():
        pending = [row for row in rows if row["op"] in ("INSERT", "UPDATE", "DELETE")]
        if pending and not any(row["op"] in ("COMMIT", "ROLLBACK") for row in rows):
            opened_at = min(row["changed_at"] for row in pending)
            report.append(
                (
                    txn_id,
                    len(pending),
                    pending[0]["seq"],
                    pending[-1]["seq"],
                    opened_at,
                    1,
                )
            )
    return report


def student_schema_migration(data_dir: str) -> list[tuple]:
    def derive_status(gpa: Decimal | None) -> str:
        return (
            "honor"
            if gpa is None or gpa >= 3
            else "good standing" if gpa >= 2 else "probation"
        )

    table = read_students(data_dir)
    added_values = {
        key: (derive_status(row["gpa"]), None) for key, row in table.items()
    }
    by_email = group_rows(table.values(), "email")
    for row in deduplicate_and_sort(read_rows(data_dir, "student_change")):
        is_valid = row["op"] == "INSERT" and has_required_fields(
            row, "student_id", "email"
        )
        if (
            is_valid
            and row["student_id"] not in table
            and (row["email"],) not in by_email
        ):
            table[row["student_id"]] = by_email[(row["email"],)] = row
            added_values[row["student_id"]] = "active", row["seq"]
    return [(*row, *added_values[row[0]]) for row in table_to_tuples(table)]


def student_batch_sync(data_dir: str) -> list[tuple]:
    students, entries = read_students(data_dir), []
    max_id = max(students, default=0)
    by_email = group_rows(students.values(), "email")
    for row in sorted(
        deduplicate_and_sort(read_rows(data_dir, "student_change")), key=batch_of
    ):
        if row["op"] == "INSERT" and row["email"] is not None:
            matches = by_email[(row["email"],)]
            action = "UPDATE"
            if not matches:
                max_id, action = max_id + 1, "INSERT"
                matches.append({"student_id": max_id, "gpa": None})
            for student in deduplicate_and_sort(matches, "student_id"):
                entries.append(
                    (
                        batch_of(row),
                        row["seq"],
                        student["student_id"],
                        action,
                        student["gpa"],
                        row["gpa"],
                    )
                )
                student["gpa"] = row["gpa"]
    return [
        decimals_to_floats(log_id, *entry) for log_id, entry in enumerate(entries, 1)
    ]


def read_user_events(data_dir: str) -> list[dict]:
    events = []
    for row in deduplicate_and_sort(read_rows(data_dir, "event_store"), "event_id"):
        try:
            fields = json.loads(row["payload"], parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(fields, dict) and type(fields.get("user_id")) is int:
            events.append(fields | row)
    return events


def visit_purchase_funnel(data_dir: str) -> list[tuple]:
    steps = ["page_view", "add_to_cart", "purchase", None]
    report = []
    sorted_events = sorted(
        read_user_events(data_dir), key=lambda row: row["event_time"]
    )
    for (user_id,), events in group_rows(sorted_events, "user_id").items():
        visits = []
        for event in events:
            if not visits or event["event_time"] - visits[-1][-1][
                "event_time"
            ] > timedelta(minutes=30):
                visits.append([])
            visits[-1].append(event)
        for visit_number, visit in enumerate(visits, 1):
            completed_steps = 0
            for event in visit:
                completed_steps += event["event_type"] == steps[completed_steps]
            stage = ["none", "viewed", "carted", "purchased"][completed_steps]
            report.append(
                (
                    user_id,
                    visit_number,
                    visit[0]["event_time"],
                    visit[-1]["event_time"],
                    len(visit),
                    stage,
                )
            )
    return report


def shop_daily_close(data_dir: str) -> list[tuple]:
    valid_customers = [
        row
        for row in read_rows(data_dir, "shop_customer")
        if has_required_fields(row, "email")
    ]
    customers = deduplicate_keep_first(valid_customers, "customer_id", "email")
    statuses = (None, "pending", "processing", "shipped", "delivered", "cancelled")
    orders = [
        row
        for row in read_rows(data_dir, "shop_order")
        if row["customer_id"] in customers
    ]
    max_id = max(
        (row["order_id"] for row in orders if row["status"] in statuses), default=0
    )
    orders = [row for row in orders if row["status"] in statuses[:-1]]
    for event in read_user_events(data_dir):
        if (
            event["event_type"] == "purchase"
            and event.get("order_id") is None
            and event["user_id"] in customers
        ):
            max_id, total = max_id + 1, event.get("total", 0)
            cents = (
                int(Decimal(total * 100).quantize(1, ROUND_HALF_UP))
                if type(total) in (int, Decimal)
                else None
            )
            orders.append(
                {
                    "order_id": max_id,
                    "customer_id": event["user_id"],
                    "total_cents": cents,
                    "is_new": True,
                }
            )
    by_customer = group_rows(orders, "customer_id")
    report = []
    for customer_id in customers:
        customer_orders = by_customer[(customer_id,)]
        totals = [
            row["total_cents"]
            for row in customer_orders
            if row["total_cents"] is not None
        ]
        last_order_id = max((row["order_id"] for row in customer_orders), default=None)
        report.append(
            (
                customer_id,
                len(customer_orders),
                sum("is_new" in row for row in customer_orders),
                sum(totals) if totals else None,
                last_order_id,
            )
        )
    return report


def university_term_close(data_dir: str) -> list[tuple]:
    departments = {
        row["dept_id"]: row["dept_name"] for row in read_rows(data_dir, "department")
    }

    def read_with_valid_dept(table: str) -> list[dict]:
        return [
            row
            for row in read_rows(data_dir, table)
            if row["dept_id"] is None or row["dept_id"] in departments
        ]

    def count_by_dept(rows: Iterable[dict]) -> Counter:
        return Counter(row["dept_id"] for row in rows)

    def compute_mean_gpa(key: int) -> Decimal | None:
        gpas = [
            row["gpa"]
            for row in final_students.values()
            if row["dept_id"] == key and row["gpa"] is not None
        ]
        return (
            (sum(gpas) / len(gpas)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if gpas
            else None
        )

    courses = {
        row["course_id"]: row
        for row in read_with_valid_dept("course")
        if row["credits"] in (None, 1, 2, 3, 4, 5, 6)
    }
    valid_students = [
        row
        for row in read_with_valid_dept("student")
        if has_required_fields(row, "email") and not is_gpa_out_of_range(row["gpa"])
    ]
    loaded_students = deduplicate_keep_first(valid_students, "student_id", "email")
    valid_enrollments = [
        row
        for row in read_rows(data_dir, "enrollment")
        if not find_enrollment_violation(row, loaded_students, courses)
    ]
    enrollments = deduplicate_keep_first(
        valid_enrollments, "enrollment_id", "student_id", "course_id", "semester"
    ).values()
    final_students = apply_with_constraints(
        dict(loaded_students), enrollments, data_dir
    )
    metrics = [
        count_by_dept(loaded_students.values()),
        count_by_dept(final_students.values()),
        {key: compute_mean_gpa(key) for key in departments},
        count_by_dept(final_students[row["student_id"]] for row in enrollments),
        count_by_dept(courses.values()),
        count_by_dept(
            row
            for row in read_with_valid_dept("employee")
            if has_required_fields(row) and row["job_title"] == "Instructor"
        ),
    ]
    return [
        decimals_to_floats(key, name, *(metric[key] for metric in metrics))
        for key, name in departments.items()
    ]
