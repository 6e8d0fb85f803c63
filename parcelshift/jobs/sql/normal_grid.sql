-- Nodes of Craig's integral: the normal tail beyond |z| is avg(exp(-z * z / divisor)) / 2 over these rows.
SELECT 2 * pow(sin((i + 0.5) * pi() / 400000), 2) AS divisor FROM range(200000) AS t(i)
