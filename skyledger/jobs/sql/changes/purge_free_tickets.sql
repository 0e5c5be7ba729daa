SELECT carrier, count(*) FILTER (cost <= 0) AS deleted,
       count(*) FILTER (cost > 0 OR cost IS NULL) AS kept,
       count(*) FILTER (cost IS NULL) AS kept_without_cost,
       coalesce(sum(list_count(seats)) FILTER (cost <= 0), 0)::BIGINT AS seats_freed
FROM tickets
GROUP BY carrier
