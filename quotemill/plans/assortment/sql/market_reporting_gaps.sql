WITH reports AS (
    SELECT DISTINCT province, market, CAST(quoted_at AS DATE) AS report_date
    FROM price_quotes
    WHERE province IS NOT NULL AND market IS NOT NULL AND quoted_at IS NOT NULL
), gaps AS (
    SELECT province, market, report_date + 1 AS gap_start, max(report_date) OVER () AS end_date,
           coalesce(lead(report_date) OVER (PARTITION BY province, market ORDER BY report_date) - 1, end_date)
               AS gap_end
    FROM reports
)
SELECT province, market, gap_start, gap_end,
       CAST(gap_end - gap_start + 1 AS INTEGER) AS silent_days, gap_end = end_date AS still_silent
FROM gaps
WHERE silent_days >= 14
