-- Rows, NULLs and distinct non-NULL values per invoice line column (DuckDB).
SELECT 'invoice_and_item_number' AS column_name, count(*) AS row_count, count(*) - count(invoice_and_item_number) AS null_count, count(DISTINCT invoice_and_item_number) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'sale_date' AS column_name, count(*) AS row_count, count(*) - count(sale_date) AS null_count, count(DISTINCT sale_date) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'store_number' AS column_name, count(*) AS row_count, count(*) - count(store_number) AS null_count, count(DISTINCT store_number) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'store_name' AS column_name, count(*) AS row_count, count(*) - count(store_name) AS null_count, count(DISTINCT store_name) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'address' AS column_name, count(*) AS row_count, count(*) - count(address) AS null_count, count(DISTINCT address) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'zip_code' AS column_name, count(*) AS row_count, count(*) - count(zip_code) AS null_count, count(DISTINCT zip_code) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'store_location' AS column_name, count(*) AS row_count, count(*) - count(store_location) AS null_count, count(DISTINCT store_location) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'county_number' AS column_name, count(*) AS row_count, count(*) - count(county_number) AS null_count, count(DISTINCT county_number) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'county' AS column_name, count(*) AS row_count, count(*) - count(county) AS null_count, count(DISTINCT county) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'category' AS column_name, count(*) AS row_count, count(*) - count(category) AS null_count, count(DISTINCT category) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'category_name' AS column_name, count(*) AS row_count, count(*) - count(category_name) AS null_count, count(DISTINCT category_name) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'vendor_number' AS column_name, count(*) AS row_count, count(*) - count(vendor_number) AS null_count, count(DISTINCT vendor_number) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'vendor_name' AS column_name, count(*) AS row_count, count(*) - count(vendor_name) AS null_count, count(DISTINCT vendor_name) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'item_number' AS column_name, count(*) AS row_count, count(*) - count(item_number) AS null_count, count(DISTINCT item_number) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'item_description' AS column_name, count(*) AS row_count, count(*) - count(item_description) AS null_count, count(DISTINCT item_description) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'pack' AS column_name, count(*) AS row_count, count(*) - count(pack) AS null_count, count(DISTINCT pack) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'bottle_volume_ml' AS column_name, count(*) AS row_count, count(*) - count(bottle_volume_ml) AS null_count, count(DISTINCT bottle_volume_ml) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'state_bottle_cost' AS column_name, count(*) AS row_count, count(*) - count(state_bottle_cost) AS null_count, count(DISTINCT state_bottle_cost) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'state_bottle_retail' AS column_name, count(*) AS row_count, count(*) - count(state_bottle_retail) AS null_count, count(DISTINCT state_bottle_retail) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'bottles_sold' AS column_name, count(*) AS row_count, count(*) - count(bottles_sold) AS null_count, count(DISTINCT bottles_sold) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'sale_dollars' AS column_name, count(*) AS row_count, count(*) - count(sale_dollars) AS null_count, count(DISTINCT sale_dollars) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'volume_sold_liters' AS column_name, count(*) AS row_count, count(*) - count(volume_sold_liters) AS null_count, count(DISTINCT volume_sold_liters) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'volume_sold_gallons' AS column_name, count(*) AS row_count, count(*) - count(volume_sold_gallons) AS null_count, count(DISTINCT volume_sold_gallons) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS row_count, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM invoice_lines
