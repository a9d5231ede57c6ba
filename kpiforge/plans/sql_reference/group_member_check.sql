-- group_member_check: reference result in DuckDB SQL over the tables registered as views.
SELECT g.group_name, g.channel, count(*) AS listed,
       bool_or(c.channel IS NOT NULL) AS known
FROM channel_groups g LEFT JOIN (SELECT DISTINCT channel FROM channels) c ON g.channel = c.channel
GROUP BY g.group_name, g.channel
