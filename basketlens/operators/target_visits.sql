-- Visits needed from 2024-07-01 to 2024-07-31: seconds over an interval in days, plus one.
SELECT customer_id, TIMESTAMP '2024-07-01 00:00:00' AS start_date, TIMESTAMP '2024-07-31 00:00:00' AS end_date,
       CASE WHEN customer_frequency > 0 THEN round(2592000.0 / customer_frequency) + 1 END::BIGINT AS required_transaction_count
FROM ({customers}) c
