-- Visit-frequency segments with a plain window over all owners (the null owner included).
WITH agg AS (
  SELECT c.customer_id,
         (max(epoch_us(r.transaction_datetime)) - min(epoch_us(r.transaction_datetime)))::HUGEINT * 1000000 // count(*) AS key,
         (max(epoch_us(r.transaction_datetime)) - min(epoch_us(r.transaction_datetime)))::DOUBLE / 1e6 / count(*) / 86400
           AS customer_frequency
  FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
  GROUP BY c.customer_id
), ranked AS (
  SELECT *, count(*) OVER (ORDER BY key ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER () AS n
  FROM agg
)
SELECT customer_id, customer_frequency,
       CASE WHEN 10 * cum <= n THEN 'Often' WHEN 100 * cum >= 67 * n THEN 'Rarely' ELSE 'Occasionally' END
         AS customer_frequency_segment
FROM ranked WHERE customer_id IS NOT NULL
