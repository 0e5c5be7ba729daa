SELECT row_number() OVER (ORDER BY seconds, grounded, lower(flight_id), flight_id)::INT AS urgency,
       flight_id, shown AS next_time,
       CASE WHEN airborne THEN 'land' WHEN ended THEN 'finish' ELSE 'depart' END AS action
FROM located JOIN clock ON seconds = next_time
QUALIFY urgency <= 50
