-- Every pair of SKUs on a receipt, by a plain self-join.
WITH held AS (SELECT DISTINCT transaction_id, sku_id FROM checks WHERE transaction_id IS NOT NULL AND sku_id IS NOT NULL),
each_sku AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (
  SELECT a.sku_id AS first_sku_id, b.sku_id AS second_sku_id, count(*) AS receipts
  FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.sku_id < b.sku_id
  GROUP BY ALL
)
SELECT first_sku_id, second_sku_id, receipts,
       receipts::DOUBLE / x.n AS first_share,
       receipts::DOUBLE / y.n AS second_share,
       receipts::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM held) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN each_sku x ON x.sku_id = first_sku_id JOIN each_sku y ON y.sku_id = second_sku_id
