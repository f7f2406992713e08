WITH hv_copies AS (
    SELECT *, COUNT(*) AS copies FROM hv_trips GROUP BY ALL
), legacy_copies AS (
    SELECT *, COUNT(*) AS copies FROM legacy_trips GROUP BY ALL
), per_source AS (
    SELECT 'hv_trips' AS source_table, copies FROM hv_copies
    UNION ALL
    SELECT 'legacy_trips', copies FROM legacy_copies
)
SELECT source_table, CAST(SUM(copies) AS BIGINT) AS trip_rows,
       COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS surplus_copies,
       COUNT(*) FILTER (WHERE copies > 1) AS repeated_groups,
       MAX(copies) AS max_copies
FROM per_source
GROUP BY 1
