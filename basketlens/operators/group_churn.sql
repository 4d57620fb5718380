-- Days since the pair's last priced purchase over its purchase interval.
WITH last AS (
  SELECT customer_id, group_id, max(epoch_us(transaction_datetime)) AS last_us
  FROM ({purchase_history}) h WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
  GROUP BY customer_id, group_id
)
SELECT p.customer_id, p.group_id,
       ((SELECT epoch_us(min(analysis_formation)) FROM analysis_date) - l.last_us)::DOUBLE / 86400e6 / p.group_frequency
         AS group_churn_rate
FROM ({periods}) p JOIN last l USING (customer_id, group_id)
