-- Store shared by the latest three receipts of each customer, else 0.
WITH own AS (
  SELECT c.customer_id, r.transaction_store_id AS store,
         row_number() OVER (PARTITION BY c.customer_id
                            ORDER BY r.transaction_datetime DESC NULLS FIRST, r.transaction_id DESC) AS rn
  FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
  WHERE c.customer_id IS NOT NULL
)
SELECT customer_id,
       CASE WHEN count(store) = 0 THEN NULL
            WHEN count(DISTINCT store) = 1 AND count(store) = count(*) THEN min(store)
            ELSE 0 END::BIGINT AS recent_store
FROM own WHERE rn <= 3 GROUP BY customer_id
