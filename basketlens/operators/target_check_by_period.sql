-- 1.15 x mean receipt total from 2023-01-01 00:00 to 2024-06-30 00:00.
SELECT c.customer_id, 1.15 * (sum(r.transaction_summ)::DOUBLE / nullif(count(r.transaction_summ), 0)) AS required_check_measure
FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
WHERE c.customer_id IS NOT NULL
  AND r.transaction_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND r.transaction_datetime <= TIMESTAMP '2024-06-30 00:00:00'
GROUP BY c.customer_id
