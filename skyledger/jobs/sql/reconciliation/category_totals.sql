WITH categories (score_tag, score_category) AS (
    VALUES ('C', 'Create Transactions'), ('U', 'Use Case Transactions'),
           ('R', 'Remove Transactions'), ('V', 'Global Views/Queries'),
           ('E', 'Event Scenarios/Sequences')
)
SELECT score_tag, score_category, count(*) AS total_possible,
       count(*) FILTER (passed) AS total_passed
FROM covered JOIN categories ON score_tag = upper(case_label[2])
GROUP BY ALL
