-- needs: zip_regions
SELECT *
FROM (
    SELECT order_id, zipcode
    FROM order_items
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_dttm DESC, batch_id DESC, zipcode NULLS LAST) = 1
)
LEFT JOIN zip_regions USING (zipcode)
