-- uses: staffed_shifts, plant_calendar_scope
SELECT * FROM staffed_shifts SEMI JOIN plant_calendar_scope USING (plant_id, shift_start)
