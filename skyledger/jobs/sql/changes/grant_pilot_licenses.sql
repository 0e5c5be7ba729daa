WITH asked AS (FROM calls WHERE operation = 'grant_pilot_license'),
holders AS (
    SELECT person_id, list_distinct([lower(one) FOR one IN coalesce(licenses, [])]) AS held
    FROM pilots
),
granted AS (
    SELECT request_seq, p.person_id, license, held
    FROM asked c JOIN holders p ON lower(p.person_id) = lower(c.person_id)
    WHERE length(license) <= 100 AND NOT list_contains(held, lower(license))
    QUALIFY request_seq = min(request_seq) OVER (PARTITION BY p.person_id, lower(license))
),
accepted AS (
    SELECT request_seq, 'applied' AS status, person_id, license,
           len(held) + count(*) OVER (PARTITION BY person_id) AS num_licenses
    FROM granted
)
SELECT * REPLACE (coalesce(status, 'rejected') AS status)
FROM (SELECT request_seq FROM asked) LEFT JOIN accepted USING (request_seq)
