SELECT *
FROM (VALUES
    (1, 'Scheduled Bottles'), (2, 'Warehouse Bottles'), (3, 'Scheduled Setup Time'),
    (4, 'Setup Recorded'), (5, 'Break Recorded'), (6, 'Stopped Recorded'),
    (7, 'Running Recorded'), (8, 'Total Time'), (9, 'Runout'), (10, 'Off Time'),
    (11, 'Avg Scheduled BPM')
) AS metrics(row_no, metric)
