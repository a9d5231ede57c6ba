-- derived_field_mismatch: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM daily_sales
),
v AS (
  SELECT DISTINCT ON (extract_id, line_no) extract_id, line_no, parsed_date AS d, year, quarter, month
  FROM lines WHERE parsed_date IS NOT NULL AND strpos(channel, ';') = 0 ORDER BY extract_id, line_no
),
b AS (
  SELECT extract_id, line_no, d,
         list_filter([
           CASE WHEN year IS NOT NULL AND year <> year(d) THEN 'year' END,
           CASE WHEN quarter IS NOT NULL AND quarter <> (CAST(year(d) AS VARCHAR) || '-' || CAST(quarter(d) AS VARCHAR))
                     AND quarter <> (CAST(year(d) AS VARCHAR) || '-0' || CAST(quarter(d) AS VARCHAR)) THEN 'quarter' END,
           CASE WHEN month IS NOT NULL AND month <> strftime(d, '%Y-%m') THEN 'month' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM v
)
SELECT extract_id, line_no, d AS sale_date, bad_fields FROM b WHERE len(bad_fields) > 0
