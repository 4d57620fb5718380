-- Unpriced lines per (customer, group): window, line count, interval and smallest discount rate.
SELECT c.customer_id, p.group_id,
       min(r.transaction_datetime) AS first_group_purchase_date,
       max(r.transaction_datetime) AS last_group_purchase_date,
       count(*) AS group_purchase,
       CASE WHEN count(*) = 1 THEN 1.0
            ELSE ((max(epoch_us(r.transaction_datetime)) - min(epoch_us(r.transaction_datetime)))::DOUBLE / 1e6 + 1)
                 / (86400.0 * count(*)) END AS group_frequency,
       coalesce(min(CASE WHEN k.sku_summ <> 0 AND k.sku_discount <> 0 THEN k.sku_discount::DOUBLE / k.sku_summ::DOUBLE END), 0)
         AS group_min_discount
FROM checks k
JOIN receipts r ON k.transaction_id = r.transaction_id
JOIN cards c ON r.customer_card_id = c.customer_card_id
JOIN product_grid p ON k.sku_id = p.sku_id
WHERE c.customer_id IS NOT NULL AND p.group_id IS NOT NULL
GROUP BY c.customer_id, p.group_id
