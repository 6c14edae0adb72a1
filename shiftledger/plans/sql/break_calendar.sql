SELECT *, NULL::TIME AS break3, NULL::INTEGER AS break3_minutes
FROM (VALUES
    (1, TIME '03:30:00', 20, TIME '06:00:00', 10),
    (2, TIME '10:00:00', 10, TIME '12:30:00', 20),
    (3, TIME '19:30:00', 20, TIME '22:00:00', 10)
) AS breaks(shift, break1, break1_minutes, break2, break2_minutes)
