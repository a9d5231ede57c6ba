-- comparison_windows: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM daily_sales
),
valid AS (SELECT channel, price_band FROM lines WHERE parsed_date IS NOT NULL AND strpos(channel, ';') = 0),
seen AS (SELECT channel, bool_or(price_band IS NOT NULL) AS banded FROM valid GROUP BY channel),
known AS (
  SELECT channel FROM seen
  UNION SELECT 'TOTAL' FROM seen WHERE banded
  UNION SELECT m.group_name FROM seen s JOIN (SELECT DISTINCT group_name, channel FROM channel_groups) m
        ON s.channel = m.channel WHERE s.banded
),
latest AS (SELECT max(parsed_date) AS d FROM lines WHERE strpos(channel, ';') = 0),
named AS (SELECT request_id, unnest(channels) AS ch, generate_subscripts(channels, 1) AS pos FROM report_requests),
firsts AS (SELECT request_id, ch, min(pos) AS pos FROM named GROUP BY request_id, ch),
unk AS (SELECT request_id, list(ch ORDER BY pos) AS names FROM firsts
        WHERE ch NOT IN (SELECT channel FROM known) GROUP BY request_id),
chk AS (
  SELECT r.request_id, coalesce(r.end_date, (SELECT d FROM latest)) AS effective_end,
         CASE WHEN r.start_date > coalesce(r.end_date, (SELECT d FROM latest)) THEN 'reversed_range'
              WHEN (r.metric1 IS NOT NULL AND r.metric1 NOT IN ('net_revenue', 'order_count', 'cogs', 'item_count', 'bundle_count', 'profit_1', 'profit_2', 'net_basket', 'margin_pct'))
                OR (r.metric2 IS NOT NULL AND r.metric2 NOT IN ('net_revenue', 'order_count', 'cogs', 'item_count', 'bundle_count', 'profit_1', 'profit_2', 'net_basket', 'margin_pct'))
              THEN 'unknown_metric' ELSE 'ok' END AS status,
         coalesce(u.names, CAST([] AS VARCHAR[])) AS unknown_channels
  FROM report_requests r LEFT JOIN unk u USING (request_id)
),
w AS (
  SELECT r.request_id, r.comparison, r.start_date, c.effective_end AS end_date,
         CASE r.comparison WHEN 'prior_year' THEN CAST(r.start_date - INTERVAL 1 YEAR AS DATE)
                           WHEN 'prior_month' THEN CAST(r.start_date - INTERVAL 1 MONTH AS DATE)
                           WHEN 'prior_week' THEN CAST(r.start_date - INTERVAL 7 DAY AS DATE) END AS prior_start
  FROM report_requests r JOIN chk c USING (request_id)
  WHERE c.status = 'ok' AND r.comparison IS NOT NULL
)
SELECT request_id, comparison, start_date, end_date, prior_start,
       CAST(prior_start + CAST(end_date - start_date AS INTEGER) AS DATE) AS prior_end FROM w
