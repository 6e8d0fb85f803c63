-- The two periods of the default study.
SELECT * FROM (VALUES
    ('control', DATE '2023-09-02', DATE '2023-09-06'),
    ('treatment', DATE '2023-09-11', DATE '2023-09-15')
) AS t(period, start_date, end_date)
