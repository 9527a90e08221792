SELECT txn_id, count(DISTINCT seq) AS statements, min(seq) AS first_seq, max(seq) AS last_seq,
       min(changed_at) AS opened_at, 1::BIGINT AS since_run
FROM student_change
WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
  AND txn_id NOT IN (SELECT txn_id FROM student_change WHERE op IN ('COMMIT', 'ROLLBACK'))
GROUP BY txn_id
