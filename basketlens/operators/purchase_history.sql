-- Priced lines summed per (customer, receipt, time, group).
SELECT c.customer_id, r.transaction_id, r.transaction_datetime, p.group_id,
       sum(s.sku_purchase_price * k.sku_amount) AS group_cost,
       sum(k.sku_summ) AS group_summ,
       sum(k.sku_summ_paid) AS group_summ_paid
FROM checks k
JOIN receipts r ON k.transaction_id = r.transaction_id
JOIN cards c ON r.customer_card_id = c.customer_card_id
JOIN product_grid p ON k.sku_id = p.sku_id
JOIN stores s ON s.transaction_store_id = r.transaction_store_id AND s.sku_id = k.sku_id
GROUP BY c.customer_id, r.transaction_id, r.transaction_datetime, p.group_id
