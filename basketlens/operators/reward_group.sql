-- Rewarded group per customer: filter candidates, then take the highest affinity.
WITH lines AS (
  SELECT c.customer_id, p.group_id, count(*) AS n, count(*) FILTER (WHERE k.sku_discount > 0) AS discounted,
         min(CASE WHEN k.sku_summ <> 0 AND k.sku_discount <> 0 THEN
               (k.sku_discount * 200000)::HUGEINT // (k.sku_summ * 100)::HUGEINT
               - CASE WHEN (k.sku_discount * 200000)::HUGEINT % (k.sku_summ * 100)::HUGEINT <> 0
                       AND (k.sku_discount < 0) <> (k.sku_summ < 0) THEN 1 ELSE 0 END
             END) AS units
  FROM checks k
  JOIN receipts r ON k.transaction_id = r.transaction_id
  JOIN cards c ON r.customer_card_id = c.customer_card_id
  JOIN product_grid p ON k.sku_id = p.sku_id
  WHERE c.customer_id IS NOT NULL AND p.group_id IS NOT NULL
  GROUP BY c.customer_id, p.group_id
), hist AS (
  SELECT customer_id, group_id, sum(group_summ - group_cost) AS gm, sum(group_summ) AS gross
  FROM ({purchase_history}) h GROUP BY customer_id, group_id
), cand AS (
  SELECT g.customer_id, g.group_id, g.group_affinity_index AS aff, l.units * 0.05 AS depth
  FROM ({groups}) g JOIN lines l USING (customer_id, group_id) JOIN hist h USING (customer_id, group_id)
  WHERE g.group_churn_rate <= 3 AND 100 * l.discounted < 90 * l.n AND l.units IS NOT NULL
    AND h.gross > 0 AND l.units * 0.05 * h.gross <= 30 * h.gm
    AND g.customer_id IN (SELECT customer_id FROM ({customers}) cu)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY aff DESC NULLS FIRST, group_id) AS rn FROM cand
)
SELECT customer_id, group_id, depth::DECIMAL(10,2) AS offer_discount_depth FROM ranked WHERE rn = 1
