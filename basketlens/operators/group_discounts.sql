-- Discounted line share, smallest rate and paid fraction of gross per pair.
WITH lines AS (
  SELECT c.customer_id, p.group_id, count(*) AS n, count(*) FILTER (WHERE k.sku_discount > 0) AS discounted
  FROM checks k
  JOIN receipts r ON k.transaction_id = r.transaction_id
  JOIN cards c ON r.customer_card_id = c.customer_card_id
  JOIN product_grid p ON k.sku_id = p.sku_id
  WHERE c.customer_id IS NOT NULL AND p.group_id IS NOT NULL
  GROUP BY c.customer_id, p.group_id
), hist AS (
  SELECT customer_id, group_id, sum(group_summ_paid) AS paid, sum(group_summ) AS gross
  FROM ({purchase_history}) h GROUP BY customer_id, group_id
)
SELECT l.customer_id, l.group_id, l.discounted::DOUBLE / l.n AS group_discount_share,
       nullif(p.group_min_discount, 0) AS group_minimum_discount,
       h.paid::DOUBLE / nullif(h.gross, 0)::DOUBLE AS group_average_discount
FROM lines l JOIN ({periods}) p USING (customer_id, group_id) LEFT JOIN hist h USING (customer_id, group_id)
