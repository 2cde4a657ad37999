-- Stock at or below its minimum, with shortfall and refill cost.
SELECT id, item_name, unit, current_stock, minimum_stock,
       CAST(minimum_stock - current_stock AS DECIMAL(10,2)) AS shortfall,
       CAST(round((minimum_stock - current_stock) * unit_price, 2) AS DECIMAL(20,2)) AS shortfall_cost
FROM stock_levels WHERE current_stock <= minimum_stock
