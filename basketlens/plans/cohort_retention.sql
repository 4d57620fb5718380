-- First months by a window, and a full grid of months.
WITH r AS (
  SELECT customer_id, CAST(date_trunc('month', transaction_datetime) AS DATE) AS sales_month, transaction_summ
  FROM receipts JOIN cards USING (customer_card_id)
  WHERE customer_id IS NOT NULL AND transaction_datetime < (SELECT min(analysis_formation) FROM analysis_date)
),
c AS (SELECT *, min(sales_month) OVER (PARTITION BY customer_id) AS cohort_month FROM r),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series((SELECT min(sales_month) FROM r), (SELECT max(sales_month) FROM r), INTERVAL 1 MONTH)) AS DATE) AS sales_month)
SELECT s.cohort_month, m.sales_month, s.cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id)::DOUBLE / s.cohort_size AS retention, count(customer_id) AS receipts, sum(transaction_summ) AS total_summ
FROM sizes s JOIN months m ON m.sales_month >= s.cohort_month
LEFT JOIN c ON c.cohort_month = s.cohort_month AND c.sales_month = m.sales_month
GROUP BY s.cohort_month, m.sales_month, s.cohort_size
