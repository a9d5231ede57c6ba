-- answer_board_requests: reference result in DuckDB SQL over the tables registered as views.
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
latest AS (SELECT max(parsed_date) AS d FROM lines WHERE strpos(channel, ';') = 0),
chk AS (
  SELECT r.request_id, coalesce(r.end_date, (SELECT d FROM latest)) AS effective_end,
         CASE WHEN r.start_date > coalesce(r.end_date, (SELECT d FROM latest)) THEN 'reversed_range'
              WHEN (r.metric1 IS NOT NULL AND r.metric1 NOT IN ('net_revenue', 'order_count', 'cogs', 'item_count', 'bundle_count', 'profit_1', 'profit_2', 'net_basket', 'margin_pct'))
                OR (r.metric2 IS NOT NULL AND r.metric2 NOT IN ('net_revenue', 'order_count', 'cogs', 'item_count', 'bundle_count', 'profit_1', 'profit_2', 'net_basket', 'margin_pct'))
              THEN 'unknown_metric' ELSE 'ok' END AS status
  FROM report_requests r
),
ok AS (SELECT r.*, c.effective_end FROM report_requests r JOIN chk c USING (request_id)
       WHERE c.status = 'ok' AND r.kind = 'board'),
chans AS (SELECT DISTINCT request_id, unnest(CASE WHEN len(channels) = 0 THEN ['TOTAL'] ELSE channels END) AS channel FROM ok),
bands AS (
  SELECT request_id, CAST(NULL AS VARCHAR) AS req_band FROM ok
),
wins AS (
  SELECT request_id, 'current' AS period, start_date AS ws, effective_end AS we FROM ok
  UNION ALL
  SELECT request_id, 'prior', CAST(start_date - INTERVAL 1 YEAR AS DATE),
         make_date(year(CAST(start_date - INTERVAL 1 YEAR AS DATE)), 12, 31) FROM ok
),
mets AS (
  SELECT request_id, coalesce(metric1, 'net_revenue') AS metric FROM ok
),
g AS (
  SELECT w.request_id, ch.channel, b.req_band AS price_band, w.period, CAST(CASE 'month' WHEN 'day' THEN c.sale_date WHEN 'month' THEN date_trunc('month', c.sale_date) WHEN 'quarter' THEN date_trunc('quarter', c.sale_date) ELSE date_trunc('year', c.sale_date) END AS DATE) AS bucket, sum(c.order_count) AS order_count, sum(c.cogs) AS cogs, sum(c.item_count) AS item_count, sum(c.bundle_count) AS bundle_count, sum(c.net_revenue) AS net_revenue, sum(c.profit_1) AS profit_1, sum(c.profit_2) AS profit_2
  FROM wins w JOIN ok o USING (request_id) JOIN chans ch USING (request_id) JOIN bands b USING (request_id)
  JOIN cube c ON c.channel = ch.channel AND c.sale_date BETWEEN w.ws AND w.we
             AND (b.req_band IS NULL OR c.price_band = b.req_band)
  GROUP BY ALL
),
r AS (SELECT request_id, channel, price_band, period, bucket, CAST(coalesce(order_count, 0) AS BIGINT) AS order_count, CAST(round_even(coalesce(cogs, 0), 2) AS DECIMAL(18,2)) AS cogs, CAST(coalesce(item_count, 0) AS BIGINT) AS item_count, CAST(coalesce(bundle_count, 0) AS BIGINT) AS bundle_count, CAST(round_even(coalesce(net_revenue, 0), 2) AS DECIMAL(18,2)) AS net_revenue, CAST(round_even(coalesce(profit_1, 0), 2) AS DECIMAL(18,2)) AS profit_1, CAST(round_even(coalesce(profit_2, 0), 2) AS DECIMAL(18,2)) AS profit_2 FROM g),
k AS (SELECT *, (CASE WHEN order_count = 0 THEN NULL ELSE CAST((sign(CAST((net_revenue) * 100 AS HUGEINT)) * sign(CAST(order_count AS HUGEINT)) * ((abs(CAST((net_revenue) * 100 AS HUGEINT)) // abs(CAST(order_count AS HUGEINT))) + CASE WHEN 2 * (abs(CAST((net_revenue) * 100 AS HUGEINT)) % abs(CAST(order_count AS HUGEINT))) > abs(CAST(order_count AS HUGEINT)) THEN 1 WHEN 2 * (abs(CAST((net_revenue) * 100 AS HUGEINT)) % abs(CAST(order_count AS HUGEINT))) = abs(CAST(order_count AS HUGEINT)) THEN (abs(CAST((net_revenue) * 100 AS HUGEINT)) // abs(CAST(order_count AS HUGEINT))) % 2 ELSE 0 END)) AS DOUBLE) / 100 END) AS net_basket, (CASE WHEN net_revenue = 0 THEN NULL ELSE CAST((sign((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) * sign(CAST((net_revenue) * 100 AS HUGEINT)) * ((abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) // abs(CAST((net_revenue) * 100 AS HUGEINT))) + CASE WHEN 2 * (abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) % abs(CAST((net_revenue) * 100 AS HUGEINT))) > abs(CAST((net_revenue) * 100 AS HUGEINT)) THEN 1 WHEN 2 * (abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) % abs(CAST((net_revenue) * 100 AS HUGEINT))) = abs(CAST((net_revenue) * 100 AS HUGEINT)) THEN (abs((10000 * (CAST((net_revenue) * 100 AS HUGEINT) - CAST((cogs) * 100 AS HUGEINT)))) // abs(CAST((net_revenue) * 100 AS HUGEINT))) % 2 ELSE 0 END)) AS DOUBLE) / 100 END) AS margin_pct FROM r),
v AS (SELECT k.*, m.metric FROM k JOIN mets m USING (request_id))
SELECT request_id, channel, period, bucket AS month, metric, CAST(CASE metric WHEN 'net_revenue' THEN net_revenue WHEN 'order_count' THEN order_count
                     WHEN 'cogs' THEN cogs WHEN 'item_count' THEN item_count WHEN 'bundle_count' THEN bundle_count
                     WHEN 'profit_1' THEN profit_1 WHEN 'profit_2' THEN profit_2
                     WHEN 'net_basket' THEN CAST(net_basket AS DECIMAL(20,2))
                     WHEN 'margin_pct' THEN CAST(margin_pct AS DECIMAL(20,2)) END AS DECIMAL(20,2)) AS value FROM v
UNION ALL
SELECT ch.request_id, ch.channel, 'current', make_date(year(o.effective_end), CAST(t.m AS INTEGER), 1),
       coalesce(o.metric1, 'net_revenue'), CAST(NULL AS DECIMAL(20,2))
FROM chans ch JOIN ok o USING (request_id), range(1, 13) t(m)
WHERE t.m > month(o.effective_end) AND ch.channel IN (SELECT channel FROM cube)
