SELECT *, CASE
    WHEN state_code IN ('WA', 'OR', 'CA', 'NV', 'ID', 'MT', 'WY', 'UT', 'CO', 'AK', 'HI') THEN 'West'
    WHEN state_code IN ('ME', 'VT', 'NY', 'NH', 'MA', 'RI', 'CT', 'NJ', 'PA') THEN 'Northeast'
    WHEN state_code IN ('ND', 'SD', 'NE', 'KS', 'MN', 'IA', 'MO', 'WI', 'IL', 'MI', 'IN', 'OH') THEN 'Midwest'
    WHEN state_code IN ('WV', 'DC', 'MD', 'VA', 'KY', 'TN', 'NC', 'MS', 'AR', 'LA', 'AL', 'GA', 'SC', 'FL', 'DE')
        THEN 'South'
    WHEN state_code IN ('AZ', 'NM', 'OK', 'TX') THEN 'Southwest'
END AS region
FROM (SELECT zip5 AS zipcode, min(state_code) AS state_code FROM routes GROUP BY zip5)
