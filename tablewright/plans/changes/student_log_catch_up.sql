WITH log AS (
    SELECT DISTINCT *, (CASE WHEN changed_at < '2025-10-01' THEN 1 WHEN changed_at < '2025-11-01' THEN 2
                             WHEN changed_at < '2025-12-01' THEN 3 ELSE 4 END)::BIGINT AS received_run
    FROM student_change
),
seen AS (SELECT run, log.* FROM range(1, 5) runs(run) JOIN log ON received_run <= run),
committed AS (
    SELECT run, txn_id FROM seen GROUP BY run, txn_id HAVING bool_or(op = 'COMMIT') AND NOT bool_or(op = 'ROLLBACK')
),
undone AS (
    SELECT run, txn_id, max(mark.seq) AS from_seq, back.seq AS to_seq
    FROM seen back JOIN seen mark USING (run, txn_id, savepoint_name)
    WHERE back.op = 'ROLLBACK_TO' AND mark.op = 'SAVEPOINT' AND mark.seq < back.seq
    GROUP BY run, txn_id, back.seq
),
tried AS (
    SELECT seq, txn_id, op, student_id, gpa, received_run, min(run) AS applied_run
    FROM seen SEMI JOIN committed USING (run, txn_id)
    WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND student_id IS NOT NULL AND NOT EXISTS (
        FROM undone WHERE undone.run = seen.run AND undone.txn_id = seen.txn_id AND seq BETWEEN from_seq AND to_seq)
    GROUP BY ALL
),
applied AS (
    FROM (FROM tried UNION ALL BY NAME SELECT student_id, gpa, 'INSERT' AS op, 0 AS applied_run FROM student)
    QUALIFY (op = 'INSERT') = (last_value(nullif(op, 'UPDATE') IGNORE NULLS) OVER (
        PARTITION BY student_id ORDER BY applied_run, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        IS DISTINCT FROM 'INSERT')
),
images AS (
    SELECT *, lag(gpa) OVER (PARTITION BY student_id ORDER BY applied_run, seq) AS earlier_gpa FROM applied
)
SELECT seq, row_number() OVER (ORDER BY applied_run, seq) AS log_id, txn_id, op, student_id, received_run, applied_run,
       if(op = 'INSERT', NULL, earlier_gpa)::DOUBLE AS old_gpa, if(op = 'DELETE', NULL, gpa)::DOUBLE AS new_gpa
FROM images
WHERE applied_run > 0
