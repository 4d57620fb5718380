-- Plain grouping sets over the purchase history with its receipts' stores.
WITH sales AS (
  SELECT r.transaction_store_id, h.group_id, CAST(date_trunc('month', h.transaction_datetime) AS DATE) AS sales_month,
         h.transaction_id, h.customer_id, h.group_summ_paid, h.group_summ_paid - h.group_cost AS margin
  FROM ({purchase_history}) h JOIN receipts r USING (transaction_id)
)
SELECT CASE WHEN GROUPING(transaction_store_id, group_id, sales_month) = 7 THEN 'total' ELSE
         concat_ws(',', CASE WHEN GROUPING(transaction_store_id) = 0 THEN 'store' END,
                        CASE WHEN GROUPING(group_id) = 0 THEN 'group' END,
                        CASE WHEN GROUPING(sales_month) = 0 THEN 'month' END) END AS level,
       transaction_store_id, group_id, sales_month,
       count(DISTINCT transaction_id) AS receipts, count(DISTINCT customer_id) AS customers,
       sum(group_summ_paid) AS paid, sum(margin) AS margin
FROM sales
GROUP BY CUBE (transaction_store_id, group_id, sales_month)
