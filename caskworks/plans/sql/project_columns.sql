-- The nine input columns as stored (DuckDB).
SELECT store_name, category_name, item_description, bottle_volume_ml, vendor_number,
    state_bottle_cost, state_bottle_retail, sale_dollars, bottles_sold
FROM invoice_lines
