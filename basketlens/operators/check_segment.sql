-- Average-check segments with a plain window over all owners (the null owner included).
WITH agg AS (
  SELECT c.customer_id,
         CASE WHEN count(r.transaction_summ) > 0
              THEN (sum(r.transaction_summ) * 100)::HUGEINT * 1000000000000 // count(r.transaction_summ) END AS key,
         sum(r.transaction_summ)::DOUBLE / nullif(count(r.transaction_summ), 0) AS customer_average_check
  FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
  GROUP BY c.customer_id
), ranked AS (
  SELECT *, count(*) OVER (ORDER BY key ASC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER () AS n
  FROM agg
)
SELECT customer_id, customer_average_check,
       CASE WHEN 10 * cum >= 9 * n THEN 'High' WHEN 100 * cum <= 67 * n THEN 'Low' ELSE 'Medium' END
         AS customer_average_check_segment
FROM ranked WHERE customer_id IS NOT NULL
