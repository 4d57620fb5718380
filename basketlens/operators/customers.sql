-- Customer mart.
SELECT s.*, p.customer_primary_store
FROM ({customer_segment}) s JOIN ({primary_store}) p USING (customer_id)
