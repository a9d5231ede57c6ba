-- missing_sales_days: reference result in DuckDB SQL over the tables registered as views.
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
),
latest AS (SELECT max(sale_date) AS day FROM fact),
span AS (SELECT feed, min(sale_date) AS first_sale FROM fact JOIN extracts USING (extract_id) GROUP BY feed),
calendar AS (
  SELECT feed, CAST(unnest(generate_series(first_sale, latest.day, INTERVAL 1 DAY)) AS DATE) AS day FROM span, latest
),
silent AS (
  SELECT feed, day FROM calendar
  EXCEPT SELECT feed, sale_date FROM fact JOIN extracts USING (extract_id)
),
runs AS (SELECT feed, day, day - CAST(row_number() OVER (PARTITION BY feed ORDER BY day) AS INTEGER) AS run FROM silent)
SELECT feed, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days,
       max(day) = (SELECT day FROM latest) AS still_silent
FROM runs GROUP BY feed, run
