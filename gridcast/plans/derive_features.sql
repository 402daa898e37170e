-- Error features, two-period shifts and the target renamed premium.
-- WITH derived
SELECT * FROM derived
