WITH exams AS (
    SELECT final_exam * 10 AS tenths,
           translate(course_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title,
           if(contains(title, 'database'), tenths, NULL) AS in_database,
           if(contains(title, 'algorithm'), tenths, NULL) AS in_algo,
           if(contains(title, 'calculus'), tenths, NULL) AS in_calc
    FROM enrollment JOIN course USING (course_id)
)
SELECT 'Average' AS metric, round(sum(in_database) / count(in_database)) / 10 AS database_avg,
       round(sum(in_algo) / count(in_algo)) / 10 AS algo_avg, round(sum(in_calc) / count(in_calc)) / 10 AS calc_avg,
       round(sum(tenths) / count(tenths)) / 10 AS overall_avg
FROM exams
