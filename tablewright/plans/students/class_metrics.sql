WITH awards(bound, amount) AS (VALUES (3.8, 5000), (3.5, 3000), (3.0, 1000)), awarded AS (
    SELECT gpa, coalesce((SELECT max(amount) FROM awards WHERE bound <= gpa), 0) AS amount FROM student
)
SELECT unnest(['Average', 'Minimum', 'Maximum', 'Total Students', 'Scholarship Recipients', 'Total Scholarship $'])
           AS metric,
       unnest([round(sum(gpa * 100) / count(gpa)) / 100, min(gpa), max(gpa), count(*), count(*) FILTER (gpa >= 3.0),
               sum(amount)]::DOUBLE[]) AS value
FROM awarded
