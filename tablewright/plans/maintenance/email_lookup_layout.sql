WITH stored_students AS (
    SELECT student_id, email AS stored_email,
           translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email_key
    FROM student
)
SELECT DISTINCT seq, stored_students.student_id, email_key, stored_email
FROM student_change JOIN stored_students
  ON email_key = translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE op = 'INSERT'
