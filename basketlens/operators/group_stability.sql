-- Mean relative deviation of consecutive purchase gaps from the interval, with a plain lag.
WITH rows AS (
  SELECT h.customer_id, h.group_id, epoch_us(h.transaction_datetime) AS t,
         epoch_us(h.transaction_datetime) - lag(epoch_us(h.transaction_datetime))
           OVER (PARTITION BY h.customer_id, h.group_id ORDER BY h.transaction_datetime) AS gap
  FROM ({purchase_history}) h
  WHERE h.customer_id IS NOT NULL AND h.group_id IS NOT NULL AND h.transaction_datetime IS NOT NULL
), pairs AS (
  SELECT DISTINCT customer_id, group_id FROM ({purchase_history}) h
  WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
), dev AS (
  SELECT r.customer_id, r.group_id, avg(abs(r.gap::DOUBLE / 86400e6 / p.group_frequency - 1)) AS s
  FROM rows r JOIN ({periods}) p USING (customer_id, group_id)
  WHERE r.gap IS NOT NULL GROUP BY r.customer_id, r.group_id
)
SELECT p.customer_id, p.group_id, coalesce(d.s, 1.0) AS group_stability_index
FROM ({periods}) p JOIN pairs USING (customer_id, group_id) LEFT JOIN dev d USING (customer_id, group_id)
