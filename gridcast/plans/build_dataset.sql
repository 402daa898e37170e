-- The half-hourly dataset over all sources and the full range.
-- WITH derived
SELECT * FROM derived
