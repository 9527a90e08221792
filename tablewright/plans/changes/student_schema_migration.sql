WITH RECURSIVE candidates AS (
    SELECT *, count(*) OVER (PARTITION BY student_id) > 1 OR count(*) OVER (PARTITION BY email) > 1 AS has_rival
    FROM (SELECT DISTINCT * FROM student_change) ANTI JOIN student USING (student_id) ANTI JOIN student s USING (email)
    WHERE op = 'INSERT' AND student_id IS NOT NULL AND first_name || last_name || email IS NOT NULL
),
rivals AS (SELECT *, row_number() OVER (ORDER BY seq) AS turn FROM candidates WHERE has_rival),
one_by_one(turn, admitted_seq, ids, emails) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::BIGINT[], []::VARCHAR[]
    UNION ALL
    SELECT turn, if(is_free, seq, NULL), if(is_free, ids || [student_id], ids), if(is_free, emails || [email], emails)
    FROM (
        SELECT rivals.*, ids, emails, NOT (list_contains(ids, student_id) OR list_contains(emails, email)) AS is_free
        FROM one_by_one JOIN rivals ON rivals.turn = one_by_one.turn + 1
    )
)
SELECT student_id, first_name, last_name, email, gpa::DOUBLE AS gpa, dept_id,
       CASE WHEN gpa < 2 THEN 'probation' WHEN gpa < 3 THEN 'good standing' ELSE 'honor' END AS status,
       NULL::BIGINT AS source_seq
FROM student
UNION ALL
SELECT student_id, first_name, last_name, email, gpa::DOUBLE, dept_id, 'active', seq
FROM candidates
WHERE NOT has_rival OR seq IN (SELECT admitted_seq FROM one_by_one)
