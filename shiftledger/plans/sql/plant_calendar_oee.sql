-- uses: calendar_counters
SELECT plant_id, line, shift_date, shift, shift_start, shift_end, count(*) AS hours,
    if(sum(time_ava) > 0, sum(time_run) / sum(time_ava), NULL) AS availability,
    if(sum(sch_rate * time_run) > 0, sum(cnt) / sum(sch_rate * time_run / 60), NULL) AS performance,
    if(sum(cnt) > 0, sum(cnt - cnt_rej) / sum(cnt), NULL) AS quality,
    availability * performance * quality AS oee
FROM calendar_counters
WHERE time_ava + time_run + sch_rate + cnt + cnt_rej IS NOT NULL
GROUP BY plant_id, line, shift_date, shift, shift_start, shift_end
