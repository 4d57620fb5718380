-- Customers, high churners and mean check per primary store.
SELECT customer_primary_store, count(*) AS customers,
       count(*) FILTER (WHERE customer_churn_rate_segment = 'High') AS high_churn_customers,
       avg(customer_average_check) AS mean_average_check
FROM ({customers}) c GROUP BY customer_primary_store
