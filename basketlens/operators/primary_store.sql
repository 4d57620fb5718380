-- Recent store unless it is 0, else the most visited store.
SELECT r.customer_id,
       CASE WHEN r.recent_store = 0 THEN m.most_visited_store ELSE r.recent_store END AS customer_primary_store
FROM ({recent_store}) r JOIN ({most_visited_store}) m USING (customer_id)
