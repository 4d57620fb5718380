-- Store with the largest share of each customer's receipts; ties by latest visit, then smallest id.
WITH per_store AS (
  SELECT c.customer_id, r.transaction_store_id AS store, count(*) AS visits, max(r.transaction_datetime) AS last_visit
  FROM receipts r JOIN cards c ON r.customer_card_id = c.customer_card_id
  WHERE c.customer_id IS NOT NULL
  GROUP BY c.customer_id, r.transaction_store_id
), ranked AS (
  SELECT *, sum(visits) OVER (PARTITION BY customer_id) AS total,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY visits DESC, last_visit DESC NULLS LAST, store ASC NULLS LAST) AS rn
  FROM per_store
)
SELECT customer_id, store AS most_visited_store, visits::DOUBLE / total AS store_share FROM ranked WHERE rn = 1
