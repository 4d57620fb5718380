-- Check, frequency and churn segments combined into one number.
SELECT a.customer_id, a.customer_average_check, a.customer_average_check_segment,
       f.customer_frequency, f.customer_frequency_segment,
       c.customer_inactive_period, c.customer_churn_rate, c.customer_churn_rate_segment,
       CASE WHEN c.customer_churn_rate_segment IS NOT NULL THEN
         1 + CASE a.customer_average_check_segment WHEN 'High' THEN 18 WHEN 'Medium' THEN 9 ELSE 0 END
           + CASE f.customer_frequency_segment WHEN 'Often' THEN 6 WHEN 'Occasionally' THEN 3 ELSE 0 END
           + CASE c.customer_churn_rate_segment WHEN 'High' THEN 2 WHEN 'Medium' THEN 1 ELSE 0 END
       END::INTEGER AS customer_segment
FROM ({check_segment}) a JOIN ({frequency_segment}) f USING (customer_id) JOIN ({churn_segment}) c USING (customer_id)
