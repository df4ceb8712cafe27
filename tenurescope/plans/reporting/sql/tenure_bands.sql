-- The cohort bands. Each reaches from `low` up to, but not including, `high`.
SELECT * FROM (VALUES
    (1, '0-3 months', -1e18, 3), (2, '3-12 months', 3, 12), (3, '1-2 years', 12, 24),
    (4, '2-3 years', 24, 36), (5, '3-4 years', 36, 48), (6, '4+ years', 48, 1e18)
) bands(band_no, band, low, high)
