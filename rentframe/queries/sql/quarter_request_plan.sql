WITH days AS (
    SELECT DISTINCT fetched_at::DATE AS run_date, date_trunc('quarter', fetched_at)::DATE AS opening
    FROM lease_feed
), numbered AS (
    SELECT *, opening + (21 + (12 - isodow(opening)) % 7)::INTEGER AS release_date,
        unnest(range(1, 13))::INTEGER AS quarter_no
    FROM days
), dated AS (
    SELECT *,
        opening - to_months(3 * (if(run_date > release_date, 13, 14) - quarter_no)) AS first_day
    FROM numbered
)
SELECT run_date, quarter_no, release_date,
    year(first_day) || 'Q' || quarter(first_day) AS ref_period,
    strftime(first_day, '%y') || 'q' || quarter(first_day) AS period_code
FROM dated
