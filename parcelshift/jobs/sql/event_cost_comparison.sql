-- needs: event_study_windows, priced_predictions
SELECT event_name, event_date,
    count(*) FILTER (ship_date < event_date) AS n_before, count(*) FILTER (ship_date >= event_date) AS n_after,
    avg(cost) FILTER (ship_date < event_date) AS mean_before, avg(cost) FILTER (ship_date >= event_date) AS mean_after,
    mean_after - mean_before AS difference
FROM event_study_windows
JOIN (SELECT event_name, min(valid_from)::DATE AS event_date FROM change_events GROUP BY ALL) USING (event_name)
LEFT JOIN priced_predictions ON ship_date BETWEEN start_date AND end_date
GROUP BY event_name, event_date
