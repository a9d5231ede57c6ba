-- repair_sales_lines: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT DISTINCT extract_id, line_no, channel, price_band, sale_date, order_count, cogs, item_count, bundle_count,
         net_revenue, profit_1, profit_2, extracted_at, trim(sale_date, ' ') AS date_text, split_part(channel, ';', 1) AS channel_text
  FROM daily_sales
),
named AS (
  SELECT *,
         coalesce((SELECT min(c.channel) FROM channels c WHERE c.channel = channel_text),
                  (SELECT min(c.channel) FROM channels c WHERE lower(trim(c.channel, ' ')) = lower(trim(channel_text, ' '))
                   HAVING count(DISTINCT c.channel) = 1), lines.channel) AS new_channel,
         coalesce((SELECT min(b.price_band) FROM price_bands b WHERE b.price_band = lines.price_band),
                  (SELECT min(b.price_band) FROM price_bands b WHERE lower(trim(b.price_band, ' ')) = lower(trim(lines.price_band, ' '))
                   HAVING count(DISTINCT b.price_band) = 1), lines.price_band) AS new_band,
         CAST(CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(date_text, '%Y-%m-%d')
                   WHEN regexp_full_match(date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN try_strptime(date_text, '%d.%m.%Y')
                   WHEN regexp_full_match(date_text, '[0-9]{8}') THEN try_strptime(date_text, '%Y%m%d') END AS DATE) AS day
  FROM lines
)
SELECT extract_id, line_no, new_channel AS channel, new_band AS price_band, day AS sale_date,
       CAST(round_even(order_count, 0) AS BIGINT) AS order_count, CAST(cogs AS DECIMAL(24,6)) AS cogs,
       CAST(round_even(item_count, 0) AS BIGINT) AS item_count, CAST(round_even(bundle_count, 0) AS BIGINT) AS bundle_count,
       CAST(net_revenue AS DECIMAL(24,6)) AS net_revenue, CAST(profit_1 AS DECIMAL(24,6)) AS profit_1,
       CAST(profit_2 AS DECIMAL(24,6)) AS profit_2, extracted_at,
       NOT regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') OR strpos(channel, ';') > 0
         OR new_channel IS DISTINCT FROM channel OR new_band IS DISTINCT FROM price_band AS repaired
FROM named
WHERE day IS NOT NULL AND strpos(new_channel, ';') = 0
