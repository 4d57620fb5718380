-- Receipts and takings per store and calendar day.
SELECT transaction_store_id, CAST(transaction_datetime AS DATE) AS sales_date, count(*) AS receipts,
       sum(transaction_summ) AS takings
FROM receipts WHERE transaction_datetime IS NOT NULL
GROUP BY transaction_store_id, CAST(transaction_datetime AS DATE)
