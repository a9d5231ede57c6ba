-- suggest_channel_names: reference result in DuckDB SQL over the tables registered as views.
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
uses AS (
  SELECT 'sales' AS source, channel AS name, count(*) AS uses FROM fact GROUP BY channel
  UNION ALL
  SELECT 'groups', channel, count(DISTINCT group_name) FROM channel_groups GROUP BY channel
  UNION ALL
  SELECT 'requests', name, count(DISTINCT request_id)
  FROM (SELECT request_id, unnest(channels) AS name FROM report_requests) WHERE name IS NOT NULL GROUP BY name
),
known AS (
  SELECT source, channel AS name FROM channels, (VALUES ('sales'), ('groups'), ('requests')) s(source)
  UNION SELECT 'requests', group_name FROM channel_groups
  UNION SELECT 'requests', 'TOTAL'
),
unknown AS (SELECT * FROM uses ANTI JOIN known USING (source, name)),
near AS (
  SELECT u.source, u.name, k.name AS meant, levenshtein(u.name, k.name) AS distance
  FROM unknown u JOIN known k ON u.source = k.source WHERE levenshtein(u.name, k.name) <= 2
),
best AS (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY source, name))
SELECT source, name, any_value(uses) AS uses, CAST(min(distance) AS INTEGER) AS distance,
       coalesce(list(meant ORDER BY meant) FILTER (WHERE meant IS NOT NULL), []) AS suggestions
FROM unknown LEFT JOIN best USING (source, name) GROUP BY source, name
