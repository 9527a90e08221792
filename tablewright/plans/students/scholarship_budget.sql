WITH awards(bound, scholarship_type, amount) AS (
    VALUES (3.8, 'Full Merit', 5000), (3.5, 'Partial Merit', 3000), (3.0, 'Encouragement', 1000)
)
SELECT scholarship_type, count(*) AS recipients, sum(amount)::BIGINT AS total_cost,
       round(sum(gpa * 100) / count(*)) / 100 AS avg_gpa
FROM student ASOF JOIN awards ON gpa >= bound
GROUP BY scholarship_type
