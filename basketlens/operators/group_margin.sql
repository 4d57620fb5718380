-- Paid minus cost over each pair's whole history.
SELECT customer_id, group_id, sum(group_summ_paid - group_cost) AS group_margin
FROM ({purchase_history}) h WHERE customer_id IS NOT NULL AND group_id IS NOT NULL
GROUP BY customer_id, group_id
