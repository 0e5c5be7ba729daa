SELECT case_label, case_name, count(*) AS total_cases, count(*) FILTER (passed) AS passed_cases
FROM covered
GROUP BY ALL
