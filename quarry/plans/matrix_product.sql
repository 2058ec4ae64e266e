WITH cells AS (
  SELECT label, "row" AS r, CAST(c.col - 1 AS INTEGER) AS col, c.value
  FROM (SELECT label, "row", any_value("values") AS v FROM matrix_rows GROUP BY label, "row"),
       unnest(v) WITH ORDINALITY AS c(value, col)
  WHERE c.value <> 0 OR isnan(c.value))
SELECT a.label, a.col AS "row", b.col AS col, sum(a.value * b.value) AS value
FROM cells a JOIN cells b ON a.label = b.label AND a.r = b.r
GROUP BY a.label, a.col, b.col
