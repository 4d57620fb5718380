-- Groups mart with the margin over each pair's latest three rows only.
SELECT g.customer_id, g.group_id, g.group_affinity_index, g.group_churn_rate, g.group_stability_index,
       m.group_margin, g.group_discount_share, g.group_minimum_discount, g.group_average_discount
FROM ({groups}) g JOIN ({group_margin_last_n}) m USING (customer_id, group_id)
