-- Size and means of each customer segment.
SELECT customer_segment, count(*) AS customers, avg(customer_average_check) AS mean_average_check,
       avg(customer_frequency) AS mean_frequency, avg(customer_churn_rate) AS mean_churn_rate
FROM ({customers}) c GROUP BY customer_segment
