SELECT student_id, dept_id, gpa::DOUBLE AS gpa, count(*) OVER peers AS dept_size,
       round(sum(gpa * 100) OVER peers / count(gpa) OVER peers) / 100 AS dept_avg,
       (min(gpa) OVER peers)::DOUBLE AS dept_min, (max(gpa) OVER peers)::DOUBLE AS dept_max,
       round((gpa * count(gpa) OVER peers - sum(gpa) OVER peers) * 100 / count(gpa) OVER peers) / 100 AS diff_from_avg,
       round(gpa * 100000 / nullif(sum(gpa * 100) OVER peers, 0)) / 10 AS pct_of_dept,
       (max(gpa) OVER ())::DOUBLE AS overall_max,
       round((gpa * count(gpa) OVER () - sum(gpa) OVER ()) * 100 / count(gpa) OVER ()) / 100 AS diff_from_overall
FROM student
WINDOW peers AS (PARTITION BY dept_id)
