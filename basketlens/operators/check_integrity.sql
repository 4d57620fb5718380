-- Key, required-value, reference and repeated-price violations.
SELECT 'personal_information' AS table_name, 'customer_id' AS column_name, 'null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM personal_information
UNION ALL SELECT 'personal_information', 'customer_id', 'duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM personal_information WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT 'sku_group', 'group_id', 'null', count(*) FILTER (WHERE group_id IS NULL) FROM sku_group
UNION ALL SELECT 'sku_group', 'group_id', 'duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM sku_group WHERE group_id IS NOT NULL GROUP BY group_id)
UNION ALL SELECT 'cards', 'customer_card_id', 'null', count(*) FILTER (WHERE customer_card_id IS NULL) FROM cards
UNION ALL SELECT 'cards', 'customer_card_id', 'duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM cards WHERE customer_card_id IS NOT NULL GROUP BY customer_card_id)
UNION ALL SELECT 'product_grid', 'sku_id', 'null', count(*) FILTER (WHERE sku_id IS NULL) FROM product_grid
UNION ALL SELECT 'product_grid', 'sku_id', 'duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM product_grid WHERE sku_id IS NOT NULL GROUP BY sku_id)
UNION ALL SELECT 'receipts', 'transaction_id', 'null', count(*) FILTER (WHERE transaction_id IS NULL) FROM receipts
UNION ALL SELECT 'receipts', 'transaction_id', 'duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM receipts WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
UNION ALL SELECT 'personal_information', 'customer_name', 'null', count(*) FILTER (WHERE customer_name IS NULL) FROM personal_information
UNION ALL SELECT 'stores', 'transaction_store_id', 'null', count(*) FILTER (WHERE transaction_store_id IS NULL) FROM stores
UNION ALL SELECT 'cards', 'customer_id', 'orphan', count(*) FROM cards c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM personal_information p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'product_grid', 'group_id', 'orphan', count(*) FROM product_grid c WHERE c.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sku_group p WHERE p.group_id = c.group_id)
UNION ALL SELECT 'stores', 'sku_id', 'orphan', count(*) FROM stores c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_grid p WHERE p.sku_id = c.sku_id)
UNION ALL SELECT 'receipts', 'customer_card_id', 'orphan', count(*) FROM receipts c WHERE c.customer_card_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cards p WHERE p.customer_card_id = c.customer_card_id)
UNION ALL SELECT 'checks', 'transaction_id', 'orphan', count(*) FROM checks c WHERE c.transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM receipts p WHERE p.transaction_id = c.transaction_id)
UNION ALL SELECT 'checks', 'sku_id', 'orphan', count(*) FROM checks c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_grid p WHERE p.sku_id = c.sku_id)
UNION ALL SELECT 'stores', 'transaction_store_id,sku_id', 'duplicate', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM (SELECT count(*) AS n FROM stores WHERE transaction_store_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY transaction_store_id, sku_id)
