WITH flagged AS (
    SELECT student_id, dept_id, gpa::DOUBLE AS gpa, gpa * count(*) OVER () > sum(gpa) OVER () AS above_overall,
           dept_id IS NOT NULL AND gpa * count(*) OVER peers > sum(gpa) OVER peers AS above_dept,
           dept_id IS NOT NULL AND gpa * 100 > round(sum(gpa * 100) OVER peers / count(*) OVER peers)::BIGINT
               AS above_dept_rounded,
           gpa * count(*) OVER peers > sum(gpa) OVER peers AS above_peers
    FROM student
    WHERE gpa IS NOT NULL
    WINDOW peers AS (PARTITION BY dept_id)
)
SELECT * FROM flagged WHERE above_overall OR above_dept OR above_dept_rounded OR above_peers
