"""The command line: run jobs and ad-hoc SQL, and edit, migrate, load, back up, compare and compact tables."""

from __future__ import annotations

import argparse
import re
from collections.abc import Callable, Sequence

from tablewright.database import (
    Copy,
    NewColumn,
    delete_rows,
    load_batch,
    migrate,
    reopen,
    update_rows,
)
from tablewright.database.copies import add_copy, drop_copy
from tablewright.database.schema import SchemaError
from tablewright.jobs import (
    Job,
    all_jobs,
    get_option_names,
    parse_option,
    get_job_summary,
)
from tablewright.operators.constraints import ConstraintError, Constraints
from tablewright.plans.departments.routines import DEPARTMENT_STATISTICS
from tablewright.plans.maintenance.backups import diff_folders, folder_row_counts
from tablewright.plans.maintenance.reporting import publish_reporting_database
from tablewright.plans.students.views import register_grade_functions
from tablewright.session import get_session
from tablewright.sources.catalog import publish_tables
from tablewright.sources.layout import compact
from tablewright.sources.snapshots import SnapshotError, back_up_folder, restore
from tablewright.sources.store import TableStore, UnknownTableError
from tablewright.sources.tables import table_names
from tablewright.streaming.runner import Pace, RewrittenTableError


class UsageError(Exception):
    """Raised when the arguments are invalid for the selected command or job."""


def _build_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, object]:
    option_names = get_option_names(job)
    job_kwargs = dict(args.option)
    if unknown_options := sorted(set(job_kwargs) - set(option_names)):
        raise UsageError(f"{args.job} has no option {', '.join(unknown_options)}")
    if "output_dir" in option_names:
        if not args.output:
            raise UsageError(f"{args.job} writes tables, so it needs --output")
        job_kwargs["output_dir"] = args.output
    if "pace" in option_names:
        job_kwargs["pace"] = Pace(args.files_per_batch, args.every)
    elif args.files_per_batch or args.every:
        raise UsageError(f"{args.job} is not a stream")
    return job_kwargs


def _cmd_list(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:<32}{get_job_summary(job)}")


def _cmd_run(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    job_kwargs = _build_job_arguments(job, args)
    spark = get_session()
    result = job(spark, args.input, **job_kwargs)
    if args.output and "output_dir" not in job_kwargs:
        result = TableStore(spark, args.output).replace(args.job, result)
    result.show(args.show, truncate=60)


def _cmd_sql(args: argparse.Namespace) -> None:
    spark = get_session()
    if args.database:
        reopen(spark, args.input, args.database)
    else:
        publish_tables(spark, args.input)
        if {"department", "student"} <= set(table_names(spark, args.input)):
            DEPARTMENT_STATISTICS.create(spark)
    register_grade_functions(spark)
    for name in args.after:
        all_jobs()[name](spark, args.input)
    result = spark.sql(args.statement)
    (
        TableStore(spark, args.output).replace("result", result)
        if args.output
        else result
    ).show(args.show, truncate=60)


def _cmd_publish(args: argparse.Namespace) -> None:
    publish_reporting_database(
        TableStore(get_session(), args.output), args.input, args.buckets
    )
    print(
        f"Published a reporting database in {args.output}; open it with 'sql --database'"
    )


def _open_store_with_views(args: argparse.Namespace) -> TableStore:
    """Open the store and register its tables as views, so subqueries see their state before the statement."""
    publish_tables(get_session(), args.store)
    return TableStore(get_session(), args.store)


def _update(args: argparse.Namespace) -> None:
    print(
        update_rows(
            _open_store_with_views(args),
            args.table,
            args.step,
            args.where,
            dict(args.set),
        )
    )


def _cmd_delete(args: argparse.Namespace) -> None:
    print(delete_rows(_open_store_with_views(args), args.table, args.step, args.where))


def _cmd_migrate(args: argparse.Namespace) -> None:
    if (args.required or args.check or args.unique) and not args.primary_key:
        raise UsageError("Constraints are declared together with --primary-key")
    unique = tuple(tuple(key.split(",")) for key in args.unique)
    rules = args.primary_key and Constraints(
        args.primary_key, tuple(args.required), tuple(args.check), unique=unique
    )
    migrate(
        TableStore(get_session(), args.store), args.table, args.step, args.add, rules
    )


def _load(args: argparse.Namespace) -> None:
    spark = get_session()
    load_batch(
        TableStore(spark, args.store),
        args.table,
        spark.read.parquet(args.rows),
        args.feed,
    )


def _cmd_add_copy(args: argparse.Namespace) -> None:
    copy = Copy(args.table, args.column or ["*"], args.where)
    add_copy(
        TableStore(get_session(), args.store),
        args.name,
        copy,
        args.bucket_by,
        args.order_by,
        args.buckets,
    )


def _cmd_drop_copy(args: argparse.Namespace) -> None:
    drop_copy(TableStore(get_session(), args.store), args.table)


def _parse_assignment(text: str) -> tuple[str, str]:
    column, value = text.split("=", 1)
    return column.strip(), value


def _parse_new_column(text: str) -> NewColumn:
    if not (
        match := re.fullmatch(
            r"(\w+)\s+(.+?)(?:\s+DEFAULT\s+(.+))?", text, re.IGNORECASE
        )
    ):
        raise argparse.ArgumentTypeError("expected 'NAME TYPE [DEFAULT VALUE]'")
    return NewColumn(*match.groups("NULL"))


def _cmd_compact(args: argparse.Namespace) -> None:
    store = TableStore(get_session(), args.store)
    with store.publish() as draft:
        for name in args.tables:
            print(name, compact(draft, name, store.read(name), draft.locations(name)))


def _cmd_unused(args: argparse.Namespace) -> None:
    for folder in TableStore(get_session(), args.store).unused_folders():
        print(folder)


def _cmd_backup(args: argparse.Namespace) -> None:
    names = args.tables or table_names(get_session(), args.input)
    if not names:
        raise UnknownTableError(f"There is no table in {args.input}")
    back_up_folder(get_session(), args.input, names, args.snapshot)
    print(f"Backed up {', '.join(names)} to {args.snapshot}")


def _cmd_restore(args: argparse.Namespace) -> None:
    restored = restore(get_session(), args.snapshot, args.output)
    print(f"Restored and verified {', '.join(restored.table_names)} in {args.output}")


def _cmd_diff(args: argparse.Namespace) -> None:
    spark = get_session()
    folder_row_counts(spark, args.live, args.restored, args.tables).show(
        100, truncate=60
    )
    diff_df = diff_folders(spark, args.live, args.restored, args.tables)
    if args.output:
        diff_df = TableStore(spark, args.output).replace("differences", diff_df)
    diff_df.show(args.show, truncate=60)


def _add_table_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        parser = add_parser(name, help=summary)
        parser.add_argument("table", metavar="TABLE")
        parser.add_argument("--store", required=True)
        parser.set_defaults(command=handler)
        return parser

    update_cmd = add_command(
        "update",
        _update,
        "change some rows of a stored table, rewriting only their files",
    )
    delete_cmd = add_command(
        "delete",
        _cmd_delete,
        "delete some rows of a stored table, rewriting only their files",
    )
    migrate_cmd = add_command(
        "migrate", _cmd_migrate, "add columns and constraints to a stored table"
    )
    for parser in (update_cmd, delete_cmd, migrate_cmd):
        parser.add_argument(
            "--step",
            required=True,
            help="a name under which this change is applied only once",
        )
    for parser in (update_cmd, delete_cmd):
        parser.add_argument("--where", required=True, metavar="SQL")
    update_cmd.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        required=True,
        metavar="COLUMN=SQL",
    )
    migrate_cmd.add_argument(
        "--add",
        type=_parse_new_column,
        action="append",
        default=[],
        metavar="'NAME TYPE [DEFAULT SQL]'",
    )
    migrate_cmd.add_argument("--primary-key", metavar="COLUMN")
    for option, metavar in {
        "--required": "COLUMN",
        "--check": "SQL",
        "--unique": "COLUMN[,COLUMN]",
    }.items():
        migrate_cmd.add_argument(option, action="append", default=[], metavar=metavar)

    load_cmd = add_command(
        "load", _load, "insert rows under a stored table's defaults and constraints"
    )
    load_cmd.add_argument(
        "--rows",
        required=True,
        help="Parquet with a column seq, which orders and identifies them",
    )
    load_cmd.add_argument(
        "--feed", default="load", help="the sender within which seq is unique"
    )

    copy_cmd = add_command(
        "add-copy",
        _cmd_add_copy,
        "keep a copy of a stored table, laid out for other reads, up to date",
    )
    copy_cmd.add_argument("--name", required=True, help="the name of the copy")
    copy_cmd.add_argument(
        "--column",
        action="append",
        metavar="SQL",
        help="by default, all that the table has now",
    )
    copy_cmd.add_argument("--where", default="true", metavar="SQL")
    layout_group = copy_cmd.add_mutually_exclusive_group(required=True)
    layout_group.add_argument("--bucket-by", metavar="COLUMN")
    layout_group.add_argument(
        "--order-by", action="append", default=[], metavar="COLUMN"
    )
    copy_cmd.add_argument(
        "--buckets", type=int, help="by default, one per shuffle partition"
    )
    add_command("drop-copy", _cmd_drop_copy, "stop keeping a copy")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name every job").set_defaults(command=_cmd_list)

    run_cmd = commands.add_parser(
        "run", help="run a job and show the start of its result"
    )
    run_cmd.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_cmd.add_argument(
        "--input",
        required=True,
        help="folder of <table>.parquet files, or the output of another job",
    )
    run_cmd.add_argument(
        "--output", help="folder for the job's tables, or for a report's whole result"
    )
    run_cmd.add_argument(
        "--option", type=parse_option, action="append", default=[], metavar="NAME=VALUE"
    )
    run_cmd.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    run_cmd.add_argument(
        "--files-per-batch", type=int, help="streams: most files in one micro-batch"
    )
    run_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="streams: keep running, for example '30 seconds'",
    )
    run_cmd.set_defaults(command=_cmd_run)

    sql_cmd = commands.add_parser(
        "sql", help="run a Spark SQL query on the tables of a data or output folder"
    )
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--input", required=True)
    sql_cmd.add_argument(
        "--after",
        choices=all_jobs(),
        action="append",
        default=[],
        metavar="JOB",
        help="job whose views the query uses",
    )
    sql_cmd.add_argument(
        "--database",
        metavar="NAME",
        help="open an output folder with its layouts and routines as NAME",
    )
    sql_cmd.add_argument("--output", help="folder in which to publish the whole result")
    sql_cmd.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    sql_cmd.set_defaults(command=_cmd_sql)

    _add_table_commands(commands.add_parser)

    publish_cmd = commands.add_parser(
        "publish", help="lay departments, students and enrollments out for SQL reports"
    )
    publish_cmd.add_argument("--input", required=True)
    publish_cmd.add_argument("--output", required=True)
    publish_cmd.add_argument(
        "--buckets", type=int, help="by default, one per shuffle partition"
    )
    publish_cmd.set_defaults(command=_cmd_publish)

    compact_cmd = commands.add_parser(
        "compact", help="rewrite tables of an output folder into few, even files"
    )
    compact_cmd.add_argument("tables", nargs="+", metavar="TABLE")
    compact_cmd.add_argument("--store", required=True)
    compact_cmd.set_defaults(command=_cmd_compact)

    unused_cmd = commands.add_parser(
        "unused", help="list the folders that an output's current version does not need"
    )
    unused_cmd.add_argument("--store", required=True)
    unused_cmd.set_defaults(command=_cmd_unused)

    backup_cmd = commands.add_parser("backup", help="write tables into a text snapshot")
    backup_cmd.add_argument(
        "tables",
        nargs="*",
        metavar="TABLE",
        help="by default all, and then the routines too",
    )
    backup_cmd.add_argument("--input", required=True)
    backup_cmd.add_argument("--snapshot", required=True)
    backup_cmd.set_defaults(command=_cmd_backup)

    restore_cmd = commands.add_parser("restore", help="load and verify a text snapshot")
    restore_cmd.add_argument("--snapshot", required=True)
    restore_cmd.add_argument("--output", required=True)
    restore_cmd.set_defaults(command=_cmd_restore)

    diff_cmd = commands.add_parser(
        "diff", help="count the rows of two folders, and list those that differ"
    )
    diff_cmd.add_argument(
        "tables",
        nargs="*",
        metavar="TABLE",
        help="by default, all that either folder has",
    )
    diff_cmd.add_argument("--live", required=True)
    diff_cmd.add_argument("--restored", required=True)
    diff_cmd.add_argument("--output", help="folder in which to publish all differences")
    diff_cmd.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="differences to print"
    )
    diff_cmd.set_defaults(command=_cmd_diff)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except (
        ConstraintError,
        RewrittenTableError,
        SchemaError,
        SnapshotError,
        UnknownTableError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
