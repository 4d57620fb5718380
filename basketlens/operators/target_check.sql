-- Method 2: the latest-receipts target for every card holder.
SELECT h.customer_id, t.required_check_measure
FROM (SELECT DISTINCT customer_id FROM cards WHERE customer_id IS NOT NULL) h
LEFT JOIN ({target_check_by_count}) t USING (customer_id)
