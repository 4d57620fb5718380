-- 1.15 x mean total of each customer's latest ten receipts.
WITH ranked AS (
  SELECT c.customer_id, r.transaction_summ,
         row_number() OVER (PARTITION BY c.customer_id
                            ORDER BY r.transaction_datetime DESC NULLS FIRST, r.transaction_id DESC) AS rn
  FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
  WHERE c.customer_id IS NOT NULL
)
SELECT customer_id, 1.15 * (sum(transaction_summ)::DOUBLE / nullif(count(transaction_summ), 0)) AS required_check_measure
FROM ranked WHERE rn <= 10 GROUP BY customer_id
