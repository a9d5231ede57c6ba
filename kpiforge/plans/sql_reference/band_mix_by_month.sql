-- band_mix_by_month: reference result in DuckDB SQL over the tables registered as views.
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
leaf AS (
  SELECT channel, price_band, sale_date, sum(order_count) AS order_count, sum(cogs) AS cogs, sum(item_count) AS item_count, sum(bundle_count) AS bundle_count, sum(net_revenue) AS net_revenue, sum(profit_1) AS profit_1, sum(profit_2) AS profit_2 FROM fact GROUP BY channel, price_band, sale_date
),
members AS (
  SELECT DISTINCT group_name, channel FROM channel_groups
  WHERE group_name IS NOT NULL AND channel IS NOT NULL
),
cube_sums AS (
  SELECT channel, false AS is_group, price_band, sale_date, order_count, cogs, item_count, bundle_count, net_revenue, profit_1, profit_2 FROM leaf
  UNION ALL
  SELECT 'TOTAL', true, price_band, sale_date, sum(order_count) AS order_count, sum(cogs) AS cogs, sum(item_count) AS item_count, sum(bundle_count) AS bundle_count, sum(net_revenue) AS net_revenue, sum(profit_1) AS profit_1, sum(profit_2) AS profit_2
  FROM leaf WHERE price_band IS NOT NULL GROUP BY price_band, sale_date
  UNION ALL
  SELECT m.group_name, true, l.price_band, l.sale_date, sum(l.order_count) AS order_count, sum(l.cogs) AS cogs, sum(l.item_count) AS item_count, sum(l.bundle_count) AS bundle_count, sum(l.net_revenue) AS net_revenue, sum(l.profit_1) AS profit_1, sum(l.profit_2) AS profit_2
  FROM leaf l JOIN members m ON l.channel = m.channel
  WHERE l.price_band IS NOT NULL GROUP BY m.group_name, l.price_band, l.sale_date
),
cube_r AS (
  SELECT channel, is_group, price_band, sale_date, CAST(coalesce(order_count, 0) AS BIGINT) AS order_count, CAST(round_even(coalesce(cogs, 0), 2) AS DECIMAL(18,2)) AS cogs, CAST(coalesce(item_count, 0) AS BIGINT) AS item_count, CAST(coalesce(bundle_count, 0) AS BIGINT) AS bundle_count, CAST(round_even(coalesce(net_revenue, 0), 2) AS DECIMAL(18,2)) AS net_revenue, CAST(round_even(coalesce(profit_1, 0), 2) AS DECIMAL(18,2)) AS profit_1, CAST(round_even(coalesce(profit_2, 0), 2) AS DECIMAL(18,2)) AS profit_2 FROM cube_sums
),
cube AS (
  SELECT channel, is_group, price_band, sale_date, order_count, cogs, item_count, bundle_count, net_revenue, profit_1, profit_2, (CASE WHEN order_count = 0 THEN NULL ELSE CAST((sign(CAST((net_revenue) * 100 AS HUGEINT)) * sign(CAST(order_count AS HUGEINT)) * ((abs(CAST((net_revenue) * 100 AS HUGEINT)) // abs(CAST(order_count AS HUGEINT))) + CASE WHEN 2 * (abs(CAST((net_revenue) * 100 AS HUGEINT)) % abs(CAST(order_count AS HUGEINT))) > abs(CAST(order_count AS HUGEINT)) THEN 1 WHEN 2 * (abs(CAST((net_revenue) * 100 AS HUGEINT)) % abs(CAST(order_count AS HUGEINT))) = abs(CAST(order_count AS HUGEINT)) THEN (abs(CAST((net_revenue) * 100 AS HUGEINT)) // abs(CAST(order_count AS HUGEINT))) % 2 ELSE 0 END)) AS DOUBLE) / 100 END) AS net_basket, (CASE WHEN net_revenue = 0 THEN NULL ELSE CAST((sign((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) * sign(CAST((net_revenue) * 100 AS HUGEINT)) * ((abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) // abs(CAST((net_revenue) * 100 AS HUGEINT))) + CASE WHEN 2 * (abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) % abs(CAST((net_revenue) * 100 AS HUGEINT))) > abs(CAST((net_revenue) * 100 AS HUGEINT)) THEN 1 WHEN 2 * (abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) % abs(CAST((net_revenue) * 100 AS HUGEINT))) = abs(CAST((net_revenue) * 100 AS HUGEINT)) THEN (abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) // abs(CAST((net_revenue) * 100 AS HUGEINT))) % 2 ELSE 0 END)) AS DOUBLE) / 100 END) AS margin_pct FROM cube_r
),
g AS (
  SELECT channel, price_band, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(order_count) AS order_count, sum(cogs) AS cogs, sum(item_count) AS item_count, sum(bundle_count) AS bundle_count, sum(net_revenue) AS net_revenue, sum(profit_1) AS profit_1, sum(profit_2) AS profit_2
  FROM cube WHERE price_band IS NOT NULL GROUP BY ALL
),
r AS (SELECT channel, price_band, month, CAST(coalesce(order_count, 0) AS BIGINT) AS order_count, CAST(round_even(coalesce(cogs, 0), 2) AS DECIMAL(18,2)) AS cogs, CAST(coalesce(item_count, 0) AS BIGINT) AS item_count, CAST(coalesce(bundle_count, 0) AS BIGINT) AS bundle_count, CAST(round_even(coalesce(net_revenue, 0), 2) AS DECIMAL(18,2)) AS net_revenue, CAST(round_even(coalesce(profit_1, 0), 2) AS DECIMAL(18,2)) AS profit_1, CAST(round_even(coalesce(profit_2, 0), 2) AS DECIMAL(18,2)) AS profit_2 FROM g)
SELECT channel, price_band, month, net_revenue,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY channel, month) = 0 THEN NULL
            ELSE CAST(100 * CAST(net_revenue AS DOUBLE) / CAST(sum(net_revenue) OVER (PARTITION BY channel, month) AS DOUBLE) AS DOUBLE) END AS share_pct
FROM r
