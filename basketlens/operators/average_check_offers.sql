-- Average-check offers with the target over 2023-01-01 .. 2024-06-30.
SELECT r.customer_id, t.required_check_measure, s.group_name, r.offer_discount_depth
FROM ({reward_group}) r JOIN ({target_check_by_period}) t USING (customer_id) JOIN sku_group s ON s.group_id = r.group_id
