"""Employee hierarchy reports: direct managers, levels, team rollups and broken manager chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import is_true, alias_columns
from tablewright.functions.text import full_name
from tablewright.operators.hierarchy import find_detached, roll_up, trace_to_roots
from tablewright.operators.joins import with_child_summary
from tablewright.operators.reshape import select_report_columns
from tablewright.sources.tables import read_table


def _to_hierarchy_edges(employees: DataFrame) -> DataFrame:
    return employees.withColumnsRenamed({"emp_id": "node", "manager_id": "parent"})


def employee_manager_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's manager, number of direct reports, and any salary in excess of the manager's."""
    employees = read_table(spark, data_dir, "employee")
    manager = F.struct(full_name().alias("name"), "salary")
    enriched = with_child_summary(
        employees.join(
            employees.select(*alias_columns(manager_id="emp_id", manager=manager)),
            "manager_id",
            "left",
        ),
        employees.select(F.col("manager_id").alias("emp_id")),
        "emp_id",
        zero=["direct_reports"],
        direct_reports=F.count("*"),
    )
    salary_diff = F.col("salary") - F.col("manager.salary")
    return select_report_columns(
        enriched,
        "emp_id",
        "job_title",
        manager_name=F.when(F.isnull("manager"), "(Top Level)").otherwise(
            F.col("manager.name")
        ),
        direct_reports="direct_reports",
        out_earns_manager=is_true(salary_diff > 0),
        salary_diff=F.when(salary_diff > 0, salary_diff),
    )


def org_chart_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, level and name indented by level for each employee whose manager chain reaches a root."""
    employees = _to_hierarchy_edges(read_table(spark, data_dir, "employee"))
    return select_report_columns(
        employees.join(trace_to_roots(employees), "node"),
        emp_id="node",
        root_id="root",
        level="level",
        indented_name=F.concat(
            F.repeat(F.lit("  "), F.col("level").cast("int")), full_name()
        ),
        job_title="job_title",
    )


def org_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and payroll over each employee and all of their direct and indirect reports."""
    measures = {"headcount": F.lit(1).cast("bigint"), "payroll": F.zeroifnull("salary")}
    teams = roll_up(
        _to_hierarchy_edges(read_table(spark, data_dir, "employee")).withColumns(
            measures
        ),
        list(measures),
    )
    return select_report_columns(
        teams, F.col("node").alias("emp_id"), *measures, depth_below="height"
    )


def manager_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees disconnected from the org chart, along with the cause: a missing manager or a cycle."""
    detached = find_detached(
        _to_hierarchy_edges(read_table(spark, data_dir, "employee"))
    )
    return select_report_columns(
        detached, emp_id="node", problem="problem", cause_id="cause"
    )
