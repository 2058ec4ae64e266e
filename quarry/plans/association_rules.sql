WITH pairs AS (SELECT DISTINCT "user", item FROM purchases WHERE item IS NOT NULL),
popular AS (SELECT item, count(*) AS n_pairs FROM pairs GROUP BY item HAVING count(*) >= 10),
active AS (
  SELECT "user", count(*) AS n_items FROM pairs
  WHERE "user" IS NOT NULL AND item IN (SELECT item FROM popular)
  GROUP BY "user" HAVING count(*) >= 5),
pruned AS (
  SELECT "user", item FROM pairs
  WHERE item IN (SELECT item FROM popular) AND "user" IN (SELECT "user" FROM active)),
l2 AS (
  SELECT a.item AS i1, b.item AS i2, count(*) AS support
  FROM pruned a JOIN pruned b ON a."user" = b."user" AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 10),
l3 AS (
  SELECT a.item AS i1, b.item AS i2, c.item AS i3, count(*) AS support
  FROM pruned a JOIN pruned b ON a."user" = b."user" AND a.item < b.item
  JOIN pruned c ON c."user" = a."user" AND b.item < c.item
  WHERE (a.item, b.item) IN (SELECT (i1, i2) FROM l2)
  GROUP BY 1, 2, 3 HAVING count(*) >= 10),
l4 AS (
  SELECT a.item AS i1, b.item AS i2, c.item AS i3, d.item AS i4, count(*) AS support
  FROM pruned a JOIN pruned b ON a."user" = b."user" AND a.item < b.item
  JOIN pruned c ON c."user" = a."user" AND b.item < c.item
  JOIN pruned d ON d."user" = a."user" AND c.item < d.item
  WHERE (a.item, b.item, c.item) IN (SELECT (i1, i2, i3) FROM l3)
  GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10),
itemsets AS (
  SELECT 2 AS k, [i1, i2] AS items, support FROM l2
  UNION ALL SELECT 3, [i1, i2, i3], support FROM l3
  UNION ALL SELECT 4, [i1, i2, i3, i4], support FROM l4),
n AS (SELECT count(*) AS n FROM active),
single AS (SELECT item, count(*) AS support FROM pruned GROUP BY item),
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
