-- Variable cost per item at the sites that do not pay the default of 1.10.
SELECT site, rate::DOUBLE AS rate
FROM (VALUES ('ALDR1', 1.00), ('BRCH1', 1.00), ('CEDR1', 1.00), ('DGWD1', 1.05), ('ELMS2', 1.05)) AS t(site, rate)
