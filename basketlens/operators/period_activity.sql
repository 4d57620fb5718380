-- Range join: the customer's history rows inside each pair's purchase window.
SELECT p.customer_id, p.group_id, count(h.customer_id) AS group_activity
FROM ({periods}) p
LEFT JOIN ({purchase_history}) h
  ON h.customer_id = p.customer_id
 AND h.transaction_datetime BETWEEN p.first_group_purchase_date AND p.last_group_purchase_date
GROUP BY p.customer_id, p.group_id
