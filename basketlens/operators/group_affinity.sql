-- Lines of the pair over the customer's history rows in the pair's window.
SELECT p.customer_id, p.group_id, p.group_purchase::DOUBLE / nullif(a.group_activity, 0) AS group_affinity_index
FROM ({periods}) p JOIN ({period_activity}) a USING (customer_id, group_id)
