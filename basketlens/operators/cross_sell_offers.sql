-- Cross-sell offers: the chosen SKU at each of its price rows, kept when 10 % of its margin rate covers the depth.
WITH units AS (
  SELECT c.customer_id, p.group_id,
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
), chosen AS (SELECT * FROM ({cross_sell_sku}))
SELECT x.customer_id, p.sku_name, (u.units * 0.05)::DECIMAL(10,2) AS offer_discount_depth
FROM chosen x
JOIN ({customers}) c USING (customer_id)
JOIN stores s ON s.transaction_store_id = c.customer_primary_store AND s.sku_id = x.sku_id
JOIN product_grid p ON p.sku_id = x.sku_id
JOIN units u ON u.customer_id = x.customer_id AND u.group_id = p.group_id
JOIN ({groups}) g ON g.customer_id = x.customer_id AND g.group_id = p.group_id
WHERE u.units IS NOT NULL
  AND ((s.sku_retail_price > 0 AND 10 * (s.sku_retail_price - s.sku_purchase_price) >= u.units * 0.05 * s.sku_retail_price)
    OR (s.sku_retail_price < 0 AND 10 * (s.sku_retail_price - s.sku_purchase_price) <= u.units * 0.05 * s.sku_retail_price))
