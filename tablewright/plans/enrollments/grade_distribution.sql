SELECT grade, count(*) AS grade_count, round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS percentage
FROM enrollment
GROUP BY grade
QUALIFY grade IS NOT NULL
