-- Highest-margin SKU at the primary store within each customer's top three stable groups,
-- by full expansion of the candidates.
WITH top AS (
  SELECT g.customer_id, g.group_id, c.customer_primary_store AS store
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY group_affinity_index DESC NULLS FIRST, group_id) AS rn
        FROM ({groups}) WHERE group_churn_rate <= 3 AND group_stability_index < 0.8) g
  JOIN ({customers}) c USING (customer_id)
  WHERE g.rn <= 3
), sizes AS (SELECT group_id, count(*) AS n FROM product_grid GROUP BY group_id),
cand AS (
  SELECT t.customer_id, s.sku_id, s.sku_retail_price - s.sku_purchase_price AS margin
  FROM top t
  JOIN stores s ON s.transaction_store_id = t.store
  JOIN product_grid p ON p.sku_id = s.sku_id AND p.group_id = t.group_id
  JOIN sizes z ON z.group_id = t.group_id
  WHERE 100 <= 100 * z.n
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY margin DESC NULLS FIRST, sku_id) AS rn FROM cand
)
SELECT customer_id, sku_id FROM ranked WHERE rn = 1
