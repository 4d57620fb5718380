-- Every pair of a card's receipts, by a plain range self-join; a card is shared within half an hour.
WITH r AS (
  SELECT transaction_id, customer_card_id, transaction_store_id AS store, transaction_datetime AS t
  FROM receipts
  WHERE customer_card_id IS NOT NULL AND transaction_datetime IS NOT NULL
    AND transaction_store_id IN (SELECT transaction_store_id FROM stores)
),
clashing AS (
  SELECT DISTINCT a.transaction_id
  FROM r a JOIN r b ON a.customer_card_id = b.customer_card_id AND a.store <> b.store
   AND b.t BETWEEN a.t - INTERVAL 30 MINUTE AND a.t + INTERVAL 30 MINUTE
)
SELECT customer_card_id, any_value(c.customer_id) AS customer_id, count(*) AS receipts, count(x.transaction_id) AS clashing_receipts
FROM r LEFT JOIN clashing x USING (transaction_id) LEFT JOIN cards c USING (customer_card_id)
GROUP BY customer_card_id HAVING count(x.transaction_id) > 0
