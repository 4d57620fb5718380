-- Inactivity and churn per customer, measured from the earliest analysis instant.
WITH agg AS (
  SELECT c.customer_id, count(*) AS receipts,
         max(epoch_us(r.transaction_datetime)) AS last_us,
         max(epoch_us(r.transaction_datetime)) - min(epoch_us(r.transaction_datetime)) AS span_us
  FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
  WHERE c.customer_id IS NOT NULL
  GROUP BY c.customer_id
), x AS (
  SELECT *, (SELECT epoch_us(min(analysis_formation)) FROM analysis_date) - last_us AS idle_us FROM agg
)
SELECT customer_id,
       idle_us::DOUBLE / 86400e6 AS customer_inactive_period,
       CASE WHEN span_us > 0 THEN idle_us::DOUBLE * receipts / span_us END AS customer_churn_rate,
       CASE WHEN span_us > 0 AND idle_us IS NOT NULL THEN
         CASE WHEN idle_us::HUGEINT * receipts <= 2 * span_us::HUGEINT THEN 'Low'
              WHEN idle_us::HUGEINT * receipts <= 5 * span_us::HUGEINT THEN 'Medium' ELSE 'High' END
       END AS customer_churn_rate_segment
FROM x
