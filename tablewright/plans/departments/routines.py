"""Department statistics exposed as a SQL table-valued function."""

from tablewright.database import Routine

# The average GPA is truncated to integer thousandths, then rounded exactly to two decimal places.
DEPARTMENT_STATISTICS = Routine(
    "department_statistics",
    """
    SELECT d.dept_id, d.dept_name, coalesce(s.student_count, 0) AS student_count, s.avg_gpa, s.min_gpa, s.max_gpa
    FROM {db}department d
    LEFT JOIN (
        SELECT dept_id, count(*) AS student_count,
            round(sum(bigint(gpa * 100)) * 10 div nullif(count(gpa), 0), -1) / 1000 AS avg_gpa,
            double(min(gpa)) AS min_gpa, double(max(gpa)) AS max_gpa
        FROM {db}student
        GROUP BY dept_id
    ) s ON s.dept_id = d.dept_id
    WHERE d.dept_id = wanted_id
    """,
    parameters="wanted_id bigint",
)
