-- Least squares on deviations from each (store, SKU) mean.
WITH o AS (
  SELECT group_id, transaction_store_id AS store, sku_id, date_trunc('month', transaction_datetime) AS month,
         sum(sku_amount)::DOUBLE AS q, sum(sku_summ_paid)::DOUBLE AS paid
  FROM checks JOIN receipts USING (transaction_id) JOIN product_grid USING (sku_id)
  WHERE sku_amount IS NOT NULL AND sku_summ_paid IS NOT NULL AND transaction_datetime IS NOT NULL
    AND transaction_store_id IS NOT NULL AND group_id IS NOT NULL
  GROUP BY ALL HAVING sum(sku_amount) > 0 AND sum(sku_summ_paid) > 0
),
d AS (
  SELECT group_id, store, sku_id,
         ln(paid / q) - avg(ln(paid / q)) OVER (PARTITION BY store, sku_id) AS x,
         ln(q) - avg(ln(q)) OVER (PARTITION BY store, sku_id) AS y
  FROM o
),
s AS (
  SELECT group_id, count(*) AS n, count(DISTINCT (store, sku_id)) AS units, sum(x * x) AS xx, sum(x * y) AS xy, sum(y * y) AS yy
  FROM d GROUP BY group_id
)
SELECT group_id, n AS observations,
       CASE WHEN xx > 1e-20 THEN round(xy / xx, 6) END AS elasticity,
       CASE WHEN xx > 1e-20 AND n - units - 1 > 0 THEN round(sqrt(greatest(yy - xy * xy / xx, 0) / (n - units - 1) / xx), 6) END AS standard_error
FROM s
