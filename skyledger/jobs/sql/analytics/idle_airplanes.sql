SELECT airline_id, tail_num, seat_capacity,
       (SELECT count(*) FROM pilots WHERE flying_airline = airline_id AND flying_tail = tail_num)
           AS num_crew,
       (SELECT count(*) FROM persons p WHERE p.location_id = a.location_id) AS num_aboard
FROM airplanes a
WHERE NOT EXISTS (FROM flights WHERE support_airline = airline_id AND support_tail = tail_num)
