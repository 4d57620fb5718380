-- Margin over each pair's latest three history rows.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, group_id
                               ORDER BY transaction_datetime DESC NULLS FIRST, transaction_id DESC) AS rn
  FROM ({purchase_history}) h WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
)
SELECT customer_id, group_id, sum(group_summ_paid - group_cost) AS group_margin
FROM ranked WHERE rn <= 3 GROUP BY customer_id, group_id
