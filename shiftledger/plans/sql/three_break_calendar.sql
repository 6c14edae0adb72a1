SELECT *
FROM (VALUES
    (1, TIME '03:30:00', 20, TIME '06:00:00', 10, TIME '02:15:00', 15),
    (2, TIME '10:00:00', 10, TIME '12:30:00', 20, TIME '14:30:00', 15),
    (3, TIME '19:30:00', 20, TIME '22:00:00', 10, TIME '18:15:00', 15)
) AS breaks(shift, break1, break1_minutes, break2, break2_minutes, break3, break3_minutes)
