SELECT flight_id, sequence, departure, arrival, leaves_at, lands_at, under_way FROM timetable
