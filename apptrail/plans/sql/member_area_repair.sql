WITH p AS (
  SELECT m.user_id, m.province, l.city, l.area, count(DISTINCT CAST(l.login_time AS DATE)) AS login_days, max(l.login_time) AS latest
  FROM members m JOIN login_events l ON l.user_id = m.user_id AND l.province = m.province
  WHERE coalesce(m.area, '') = '' AND l.area <> '' AND l.city NOT IN ('', 'null', chr(65533) || chr(65533), chr(65533) || chr(65533) || 'e')
    AND (coalesce(m.city, '') = '' OR m.city = l.city)
  GROUP BY ALL
)
SELECT user_id, province, city, area, login_days FROM p
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY login_days DESC, latest DESC, city, area) = 1
