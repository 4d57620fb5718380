-- One over the number of catalogue SKUs in the group, for each pair of the history.
WITH pairs AS (
  SELECT DISTINCT customer_id, group_id FROM ({purchase_history}) h
  WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
), sizes AS (SELECT group_id, count(*) AS n FROM product_grid GROUP BY group_id)
SELECT p.customer_id, p.group_id, g.sku_id, 1.0 / s.n AS sku_share
FROM pairs p JOIN product_grid g ON g.group_id = p.group_id JOIN sizes s ON s.group_id = p.group_id
