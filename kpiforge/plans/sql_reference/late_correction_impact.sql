-- late_correction_impact: reference result in DuckDB SQL over the tables registered as views.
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
t AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month,
             extracted_at >= CAST(CAST(date_trunc('month', sale_date) AS DATE) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS late
      FROM fact)
SELECT channel, month,
       CAST(round_even(coalesce(sum(CASE WHEN NOT late THEN net_revenue END), 0), 2) AS DECIMAL(18,2)) AS close_revenue,
       CAST(round_even(coalesce(sum(net_revenue), 0), 2) AS DECIMAL(18,2)) AS final_revenue,
       CAST(round_even(coalesce(sum(net_revenue), 0), 2) - round_even(coalesce(sum(CASE WHEN NOT late THEN net_revenue END), 0), 2) AS DECIMAL(18,2)) AS change,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_lines
FROM t GROUP BY channel, month
