WITH e AS (SELECT evnt_key, biz_evnt_key, string_split(payload, '&') AS parts FROM first_copy WHERE payload IS NOT NULL),
p AS (SELECT evnt_key, biz_evnt_key, unnest(parts) AS pair, unnest(range(1, len(parts) + 1)) AS pos FROM e),
kv AS (
  SELECT evnt_key, biz_evnt_key, pos,
    CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, 1, strpos(pair, '=') - 1) ELSE pair END AS payload_key,
    CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, strpos(pair, '=') + 1) ELSE '' END AS value
  FROM p
),
per AS (
  SELECT biz_evnt_key, payload_key, evnt_key, count(*) AS n, arg_min(value, pos) AS first_value, max(length(value)) AS len
  FROM kv GROUP BY ALL
)
SELECT biz_evnt_key, payload_key, count(*) AS events, count(*) FILTER (WHERE n > 1) AS repeated,
  count(*) FILTER (WHERE first_value = '') AS empty, CAST(max(len) AS INTEGER) AS max_len
FROM per GROUP BY ALL
