-- Margin over history rows since midnight of the analysis date minus 90 days.
SELECT customer_id, group_id, sum(group_summ_paid - group_cost) AS group_margin
FROM ({purchase_history}) h
WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
  AND transaction_datetime >= (SELECT CAST(min(analysis_formation) AS DATE) - 90 FROM analysis_date)
GROUP BY customer_id, group_id
