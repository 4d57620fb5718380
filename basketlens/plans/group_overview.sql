-- Buyers, means, total margin and never-discounted buyers per product group.
SELECT g.group_id, s.group_name, count(*) AS pairs, avg(g.group_affinity_index) AS mean_affinity,
       avg(g.group_churn_rate) AS mean_churn_rate, sum(g.group_margin) AS total_margin,
       count(*) FILTER (WHERE g.group_minimum_discount IS NULL) AS never_discounted_pairs
FROM ({groups}) g LEFT JOIN sku_group s ON s.group_id = g.group_id
GROUP BY g.group_id, s.group_name
