-- rejected_extract_rows: reference result in DuckDB SQL over the tables registered as views.
WITH lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE) END AS parsed_date
  FROM daily_sales
)
SELECT DISTINCT ON (extract_id, line_no)
       extract_id, line_no,
       CASE WHEN parsed_date IS NULL THEN 'bad_date' ELSE 'bad_channel' END AS reason,
       channel, sale_date AS raw_sale_date, extracted_at
FROM lines
WHERE parsed_date IS NULL OR strpos(channel, ';') > 0
ORDER BY extract_id, line_no
