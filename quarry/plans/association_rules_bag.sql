WITH bag AS (SELECT "user", item FROM purchases WHERE item IS NOT NULL),
popular AS (SELECT item FROM bag GROUP BY item HAVING count(*) >= 10),
active AS (
  SELECT "user" FROM bag WHERE "user" IS NOT NULL AND item IN (SELECT item FROM popular)
  GROUP BY "user" HAVING count(*) >= 5),
m AS (
  SELECT "user", item, count(*) AS m FROM bag
  WHERE item IN (SELECT item FROM popular) AND "user" IN (SELECT "user" FROM active) GROUP BY 1, 2),
l2 AS (
  SELECT a.item AS i1, b.item AS i2, sum(a.m * b.m) AS support
  FROM m a JOIN m b ON a."user" = b."user" AND a.item < b.item
  GROUP BY 1, 2 HAVING sum(a.m * b.m) >= 10),
c3 AS (SELECT a.i1, a.i2, b.i2 AS i3 FROM l2 a JOIN l2 b ON a.i1 = b.i1 AND a.i2 < b.i2),
l3 AS (
  SELECT c.i1, c.i2, c.i3, sum(x.m * y.m * z.m) AS support
  FROM c3 c JOIN m x ON x.item = c.i1
  JOIN m y ON y."user" = x."user" AND y.item = c.i2
  JOIN m z ON z."user" = x."user" AND z.item = c.i3
  GROUP BY 1, 2, 3 HAVING sum(x.m * y.m * z.m) >= 10),
c4 AS (SELECT a.i1, a.i2, a.i3, b.i3 AS i4 FROM l3 a JOIN l3 b ON a.i1 = b.i1 AND a.i2 = b.i2 AND a.i3 < b.i3),
l4 AS (
  SELECT c.i1, c.i2, c.i3, c.i4, sum(x.m * y.m * z.m * w.m) AS support
  FROM c4 c JOIN m x ON x.item = c.i1
  JOIN m y ON y."user" = x."user" AND y.item = c.i2
  JOIN m z ON z."user" = x."user" AND z.item = c.i3
  JOIN m w ON w."user" = x."user" AND w.item = c.i4
  GROUP BY 1, 2, 3, 4 HAVING sum(x.m * y.m * z.m * w.m) >= 10),
itemsets AS (
  SELECT 2 AS k, [i1, i2] AS items, CAST(support AS BIGINT) AS support FROM l2
  UNION ALL SELECT 3, [i1, i2, i3], CAST(support AS BIGINT) FROM l3
  UNION ALL SELECT 4, [i1, i2, i3, i4], CAST(support AS BIGINT) FROM l4),
n AS (SELECT count(*) AS n FROM active),
single AS (SELECT item, sum(m) AS support FROM m GROUP BY item),
r AS (
  SELECT list_filter(s.items, lambda x: x != y.y) AS antecedent, y.y AS consequent, s.support
  FROM (SELECT items, support FROM itemsets WHERE k = 4) s, unnest(s.items) AS y(y)),
metrics AS (
  SELECT r.antecedent, r.consequent, r.support,
         r.support / a.support AS confidence,
         r.support / a.support - si.support / n.n AS interest
  FROM r JOIN (SELECT items, support FROM itemsets WHERE k = 3) a ON a.items = r.antecedent
  JOIN single si ON si.item = r.consequent CROSS JOIN n)
SELECT antecedent, consequent, support, confidence, interest FROM metrics WHERE confidence > 0.05 AND interest > 0.02
