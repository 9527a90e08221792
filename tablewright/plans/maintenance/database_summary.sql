SELECT DATE '2026-01-01' AS run_date, (SELECT count(*) FROM student) AS students,
       (SELECT round(sum(gpa * 100) / count(gpa)) / 100 FROM student) AS avg_gpa,
       (SELECT count(*) FROM enrollment) AS enrollments,
       (SELECT round(10 * sum(final_exam) / count(final_exam)) / 10 FROM enrollment) AS avg_final_exam,
       count(*) AS order_count, round(sum(total_cents) / count(total_cents)) AS avg_order_cents
FROM shop_order
