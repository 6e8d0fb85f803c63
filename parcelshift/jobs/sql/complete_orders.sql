-- The labelled orders without a null, with packaging added to their costs.
-- needs: labelled_orders
SELECT * REPLACE (cpo + 1.3::DOUBLE * num_shipments_order AS cpo, cpp + 1.3 AS cpp)
FROM labelled_orders
WHERE COLUMNS(*) IS NOT NULL
