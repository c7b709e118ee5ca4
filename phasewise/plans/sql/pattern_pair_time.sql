-- Phases and time per unordered pair of distinct patterns seen together.
WITH s AS (
  SELECT row_number() OVER () AS id, list_distinct(patterns) AS ps, duration FROM phases
  WHERE npatterns <> 0 AND duration IS NOT NULL
), t AS (
  SELECT id, unnest(ps) AS pattern, duration FROM s
)
SELECT a.pattern AS pattern_a, b.pattern AS pattern_b, count(*) AS phases, sum(a.duration) AS total
FROM t AS a JOIN t AS b ON a.id = b.id AND a.pattern < b.pattern
GROUP BY 1, 2
