-- period_to_date: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM daily_sales
),
l AS (SELECT max(parsed_date) AS d FROM lines WHERE strpos(channel, ';') = 0)
SELECT 'month_to_date' AS window_name, CAST(date_trunc('month', d) AS DATE) AS start_date, d AS end_date FROM l
UNION ALL
SELECT 'year_to_date', CAST(date_trunc('year', d) AS DATE), d FROM l
