-- The default range of the shipping cost script, as a single period.
SELECT 'all' AS period, DATE '2023-08-21' AS start_date, DATE '2023-09-25' AS end_date
