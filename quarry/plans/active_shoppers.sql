WITH pairs AS (SELECT DISTINCT "user", item FROM purchases WHERE item IS NOT NULL),
popular AS (SELECT item, count(*) AS n_pairs FROM pairs GROUP BY item HAVING count(*) >= 10),
active AS (
  SELECT "user", count(*) AS n_items FROM pairs
  WHERE "user" IS NOT NULL AND item IN (SELECT item FROM popular)
  GROUP BY "user" HAVING count(*) >= 5),
pruned AS (
  SELECT "user", item FROM pairs
  WHERE item IN (SELECT item FROM popular) AND "user" IN (SELECT "user" FROM active))
SELECT "user", n_items FROM active
