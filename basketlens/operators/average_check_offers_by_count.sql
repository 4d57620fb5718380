-- Average-check offers with the target from each customer's latest ten receipts.
SELECT r.customer_id, t.required_check_measure, s.group_name, r.offer_discount_depth
FROM ({reward_group}) r JOIN ({target_check}) t USING (customer_id) JOIN sku_group s ON s.group_id = r.group_id
