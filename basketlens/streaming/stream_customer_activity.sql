-- Receipt count, spend, first and last visit per card owner.
SELECT c.customer_id, count(*) AS receipts, sum(r.transaction_summ) AS total_summ,
       min(r.transaction_datetime) AS first_receipt, max(r.transaction_datetime) AS last_receipt
FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
WHERE c.customer_id IS NOT NULL
GROUP BY c.customer_id
