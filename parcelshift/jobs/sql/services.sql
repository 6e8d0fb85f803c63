-- The carrier behind each service code.
SELECT unnest(codes) AS code, carrier
FROM (VALUES
    ('fedex', ['FDXGD', 'FDXON', 'FDXHD', 'FDXST', 'FDX2D']),
    ('ontrac', ['ONTRGD']),
    ('usps', ['USPS1C', 'FIRST', 'USPS1CHJ'])
) AS t(carrier, codes)
