-- Visit-frequency offers with the dates in order and the count in days.
SELECT v.customer_id, v.start_date, v.end_date, v.required_transaction_count, s.group_name, r.offer_discount_depth
FROM ({target_visits_corrected}) v JOIN ({reward_group}) r USING (customer_id) JOIN sku_group s ON s.group_id = r.group_id
