-- The weeks of the weekly study, as periods named for their start dates.
SELECT day::DATE::VARCHAR AS period, day::DATE AS start_date, day::DATE + 7 AS end_date,
    if(day < DATE '2023-09-11', 'control', 'treatment') AS study_period
FROM range(DATE '2023-08-28', DATE '2023-09-25', INTERVAL 7 DAY) AS t(day)
