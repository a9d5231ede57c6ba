-- revenue_change_drivers: reference result in DuckDB SQL over the tables registered as views.
WITH fact AS (
  SELECT DISTINCT extract_id, line_no, channel, price_band, CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) AS day,
         CAST(net_revenue AS DECIMAL(24,6)) AS net_revenue, CAST(round_even(item_count, 0) AS BIGINT) AS item_count
  FROM daily_sales
  WHERE regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND strpos(channel, ';') = 0
),
latest AS (SELECT max(day) AS last_day, CAST(date_trunc('year', max(day)) AS DATE) AS first_day FROM fact),
windows AS (
  SELECT first_day, last_day, CAST(first_day - INTERVAL 1 YEAR AS DATE) AS prior_first,
         CAST(first_day - INTERVAL 1 YEAR AS DATE) + CAST(last_day - first_day AS INTEGER) AS prior_last
  FROM latest
),
daily AS (
  SELECT channel, price_band, day, round_even(coalesce(sum(net_revenue), 0), 2) AS net_revenue,
         coalesce(sum(item_count), 0) AS item_count
  FROM fact WHERE day IS NOT NULL GROUP BY ALL
),
sums AS (
  SELECT channel, price_band,
         CAST(coalesce(sum(net_revenue) FILTER (day BETWEEN first_day AND last_day), 0) AS DECIMAL(18,2)) AS cur_net_revenue,
         CAST(coalesce(sum(net_revenue) FILTER (day BETWEEN prior_first AND prior_last), 0) AS DECIMAL(18,2)) AS prior_net_revenue,
         CAST(coalesce(sum(item_count) FILTER (day BETWEEN first_day AND last_day), 0) AS BIGINT) AS cur_item_count,
         CAST(coalesce(sum(item_count) FILTER (day BETWEEN prior_first AND prior_last), 0) AS BIGINT) AS prior_item_count
  FROM daily, windows
  WHERE day BETWEEN first_day AND last_day OR day BETWEEN prior_first AND prior_last
  GROUP BY ALL
),
effects AS (
  SELECT *, cur_net_revenue - prior_net_revenue AS change,
         CASE WHEN cur_item_count <= 0 OR prior_item_count <= 0 THEN CAST(cur_net_revenue - prior_net_revenue AS DOUBLE)
              ELSE (cur_item_count - prior_item_count) * CAST(prior_net_revenue AS DOUBLE) / prior_item_count END AS volume_effect
  FROM sums
)
SELECT *, CAST(change AS DOUBLE) - volume_effect AS price_effect FROM effects
