-- opening_report: reference result in DuckDB SQL over the tables registered as views.
WITH fact AS (
  SELECT DISTINCT extract_id, line_no, price_band, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS day,
         CAST(net_revenue AS DECIMAL(24,6)) AS net_revenue
  FROM daily_sales
  WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND strpos(channel, ';') = 0
),
latest AS (SELECT max(day) AS last_day FROM fact),
banded AS (
  SELECT day, price_band, round_even(coalesce(sum(net_revenue), 0), 2) AS net_revenue
  FROM fact WHERE price_band IS NOT NULL GROUP BY day, price_band
)
SELECT 'TOTAL' AS channel, day, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue
FROM banded, latest
WHERE day BETWEEN date_trunc('month', last_day) AND last_day
GROUP BY day
