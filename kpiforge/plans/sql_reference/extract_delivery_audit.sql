-- extract_delivery_audit: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM daily_sales
),
r AS (SELECT extract_id, count(DISTINCT line_no) AS received_lines, count(*) AS n FROM lines GROUP BY extract_id),
v AS (SELECT extract_id, min(parsed_date) AS oldest FROM lines WHERE parsed_date IS NOT NULL AND strpos(channel, ';') = 0 GROUP BY extract_id)
SELECT e.extract_id, e.feed, e.delivered_at, e.declared_rows,
       CAST(coalesce(r.received_lines, 0) AS BIGINT) AS received_lines,
       CAST(coalesce(r.n, 0) - coalesce(r.received_lines, 0) AS BIGINT) AS repeated_lines,
       CASE WHEN e.declared_rows IS NULL THEN NULL ELSE e.declared_rows = coalesce(r.received_lines, 0) END AS complete,
       CAST(datediff('day', v.oldest, CAST(timezone('UTC', e.delivered_at) AS DATE)) AS INTEGER) AS max_lag_days
FROM extracts e LEFT JOIN r USING (extract_id) LEFT JOIN v USING (extract_id)
