-- The earliest analysis instant.
SELECT min(analysis_formation) AS analysis_formation FROM analysis_date
