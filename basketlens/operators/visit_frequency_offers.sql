-- Visit-frequency offers with the dates swapped: a negative span in seconds over days.
SELECT c.customer_id, TIMESTAMP '2024-07-31 00:00:00' AS start_date, TIMESTAMP '2024-07-01 00:00:00' AS end_date,
       (CASE WHEN c.customer_frequency > 0 THEN round(-2592000.0 / c.customer_frequency) + 1 END)::BIGINT AS required_transaction_count,
       s.group_name, r.offer_discount_depth
FROM ({customers}) c JOIN ({reward_group}) r USING (customer_id) JOIN sku_group s ON s.group_id = r.group_id
