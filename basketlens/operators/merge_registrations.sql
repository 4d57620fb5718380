-- Rows of the same normalised name, surname and e-mail, by a plain window.
WITH keys AS (
  SELECT customer_id,
         trim(lower(nfc_normalize(customer_name))) AS n,
         trim(lower(nfc_normalize(coalesce(customer_surname, '')))) AS s,
         coalesce(trim(lower(nfc_normalize(customer_primary_email))), '') AS e
  FROM personal_information
)
SELECT customer_id,
       CASE WHEN e = '' THEN customer_id ELSE min(customer_id) OVER (PARTITION BY n, s, e) END AS person_id,
       CASE WHEN e = '' THEN 1 ELSE count(*) OVER (PARTITION BY n, s, e) END AS registrations
FROM keys
