-- Groups mart: every per-pair measure, joined.
SELECT a.customer_id, a.group_id, a.group_affinity_index, c.group_churn_rate, s.group_stability_index,
       m.group_margin, d.group_discount_share, d.group_minimum_discount, d.group_average_discount
FROM ({group_affinity}) a
JOIN ({group_churn}) c USING (customer_id, group_id)
JOIN ({group_stability}) s USING (customer_id, group_id)
JOIN ({group_margin}) m USING (customer_id, group_id)
JOIN ({group_discounts}) d USING (customer_id, group_id)
