-- Rules a -> b with support >= 100 baskets, confidence and lift.
WITH b AS (
  SELECT row_number() OVER () AS rid, list_distinct(list_filter(hashtags, lambda x: x IS NOT NULL)) AS basket
  FROM archive_records
), nb AS (
  SELECT count(*) AS n FROM b WHERE len(basket) > 0
), e AS (
  SELECT rid, unnest(basket) AS tag FROM b
), single AS (
  SELECT tag, count(*) AS n_tag FROM e GROUP BY tag
), pair AS (
  SELECT x.tag AS a, y.tag AS b, count(*) AS support
  FROM e x JOIN e y ON x.rid = y.rid AND x.tag <> y.tag
  GROUP BY 1, 2 HAVING count(*) >= 100
)
SELECT a AS antecedent, b AS consequent, support, support / sa.n_tag AS confidence,
       support * nb.n / (sa.n_tag * sb.n_tag) AS lift
FROM pair JOIN single sa ON sa.tag = a JOIN single sb ON sb.tag = b CROSS JOIN nb
