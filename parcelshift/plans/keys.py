"""Join keys for the derived tables. The most selective column is listed first because Spark sorts on it first."""

ORDER_KEY = ["order_id", "period"]
ORDER_PRODUCT_KEY = ["order_id", "partnumber", "period"]
PACKAGE_KEY = ["tracking_number", "period"]
DESTINATION_KEY = ["zipcode", "batch_date"]
