-- channel_activity: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM daily_sales
),
fact AS (
  SELECT DISTINCT ON (extract_id, line_no)
         extract_id, line_no, channel, price_band, parsed_date AS sale_date,
         CAST(round_even(order_count, 0) AS BIGINT) AS order_count,
         CAST(cogs AS DECIMAL(24,6)) AS cogs,
         CAST(round_even(item_count, 0) AS BIGINT) AS item_count,
         CAST(round_even(bundle_count, 0) AS BIGINT) AS bundle_count,
         CAST(net_revenue AS DECIMAL(24,6)) AS net_revenue,
         CAST(profit_1 AS DECIMAL(24,6)) AS profit_1,
         CAST(profit_2 AS DECIMAL(24,6)) AS profit_2,
         extracted_at
  FROM lines
  WHERE parsed_date IS NOT NULL AND strpos(channel, ';') = 0 AND (TRUE)
  ORDER BY extract_id, line_no
)
SELECT f.channel, min(f.sale_date) AS first_day, max(f.sale_date) AS last_day, count(DISTINCT f.sale_date) AS active_days,
       any_value(c.opened_on) AS opened_on, any_value(c.closed_on) AS closed_on,
       CASE WHEN bool_or(c.channel IS NOT NULL) THEN
         CAST(sum(CASE WHEN f.sale_date < c.opened_on OR (c.closed_on IS NOT NULL AND f.sale_date >= c.closed_on) THEN 1 ELSE 0 END) AS BIGINT)
       END AS lines_outside
FROM fact f LEFT JOIN channels c ON f.channel = c.channel
GROUP BY f.channel
