-- Share of the customer's receipts in the pair's window that hold the group.
WITH own AS (
  SELECT customer_id, group_id, count(DISTINCT transaction_id) AS receipts
  FROM ({purchase_history}) h JOIN ({periods}) p USING (customer_id, group_id)
  WHERE h.transaction_datetime BETWEEN p.first_group_purchase_date AND p.last_group_purchase_date
  GROUP BY customer_id, group_id
)
SELECT a.customer_id, a.group_id, coalesce(o.receipts, 0)::DOUBLE / nullif(a.group_activity, 0) AS group_affinity_index
FROM ({period_activity_corrected}) a LEFT JOIN own o USING (customer_id, group_id)
