WITH letters(bound, letter) AS (
    VALUES (90, 'AA'), (85, 'BA'), (80, 'BB'), (75, 'CB'), (65, 'CC'), (55, 'DC'), (50, 'DD')
), scored AS (
    SELECT *, 0.30 * midterm + 0.30 * final_exam + 0.40 * project AS score FROM enrollment
)
SELECT enrollment_id, student_id, score::DOUBLE AS weighted_avg,
       coalesce((SELECT arg_max(letter, bound) FROM letters WHERE bound <= score), 'FF') AS letter,
       if(score IS NULL, NULL, greatest(midterm, final_exam, project)) AS best_score,
       if(score IS NULL, NULL, least(midterm, final_exam, project)) AS worst_score
FROM scored
