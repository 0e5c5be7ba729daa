WITH counts AS (
    SELECT case_label, case_name, count(*) AS total, count(*) FILTER (passed) AS passing
    FROM covered
    GROUP BY ALL
),
scores AS (
    SELECT *, (round(100 * scoring_weight::BIGINT * passing / total)::BIGINT * 0.01) AS score
    FROM counts JOIN check_cases USING (case_label, case_name)
)
SELECT DISTINCT case_label, case_name, score::DECIMAL(20, 2) AS final_score, scoring_weight
FROM scores WHERE passing < total
UNION ALL
SELECT NULL, 'REMAINING CORRECT CASES', sum(score)::DECIMAL(20, 2), NULL
FROM scores WHERE passing = total
UNION ALL
SELECT NULL, 'TOTAL SCORE', sum(score)::DECIMAL(20, 2), NULL FROM scores
