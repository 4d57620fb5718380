-- Share of the pair's history receipts holding a line of each SKU of the group.
WITH r AS (
  SELECT DISTINCT customer_id, group_id, transaction_id FROM ({purchase_history}) h
  WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
), sizes AS (SELECT customer_id, group_id, count(*) AS n FROM r GROUP BY customer_id, group_id),
held AS (
  SELECT r.customer_id, r.group_id, k.sku_id, count(DISTINCT r.transaction_id) AS m
  FROM r JOIN checks k ON k.transaction_id = r.transaction_id
  JOIN product_grid g ON g.sku_id = k.sku_id AND g.group_id = r.group_id
  GROUP BY r.customer_id, r.group_id, k.sku_id
)
SELECT s.customer_id, s.group_id, g.sku_id, coalesce(h.m, 0)::DOUBLE / s.n AS sku_share
FROM sizes s JOIN product_grid g ON g.group_id = s.group_id
LEFT JOIN held h ON h.customer_id = s.customer_id AND h.group_id = s.group_id AND h.sku_id = g.sku_id
