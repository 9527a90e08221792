WITH undone AS (
    SELECT back.txn_id, max(mark.seq) AS from_seq, back.seq AS to_seq
    FROM student_change back JOIN student_change mark USING (txn_id, savepoint_name)
    WHERE back.op = 'ROLLBACK_TO' AND mark.op = 'SAVEPOINT' AND mark.seq < back.seq
    GROUP BY ALL
)
SELECT DISTINCT seq, txn_id, op, student_id,
       CASE WHEN txn_id IN (SELECT txn_id FROM student_change WHERE op = 'ROLLBACK') THEN 'rolled_back'
            WHEN txn_id NOT IN (SELECT txn_id FROM student_change WHERE op = 'COMMIT') THEN 'open'
            WHEN EXISTS (FROM undone WHERE undone.txn_id = change.txn_id AND seq BETWEEN from_seq AND to_seq)
                THEN 'undone'
            ELSE 'kept' END AS outcome
FROM student_change change
WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
