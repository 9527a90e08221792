"""Database operations on a directory of tables: DML, migrations, validated loads, copies and SQL catalog access."""

from tablewright.database.copies import add_copy, drop_copy
from tablewright.database.edits import delete_rows, update_rows
from tablewright.database.opening import (
    Routine,
    declare_routines,
    declare_statistics,
    reopen,
)
from tablewright.database.schema import (
    NewColumn,
    declare_constraints,
    declared_constraints,
    load_batch,
    migrate,
)
from tablewright.sources.copies import Copy

__all__ = [
    "Copy",
    "NewColumn",
    "Routine",
    "add_copy",
    "declare_constraints",
    "declare_routines",
    "declare_statistics",
    "declared_constraints",
    "delete_rows",
    "drop_copy",
    "load_batch",
    "migrate",
    "reopen",
    "update_rows",
]
