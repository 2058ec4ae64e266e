SELECT label, "row", CAST(c.col - 1 AS INTEGER) AS col, c.value
FROM (SELECT label, "row", any_value("values") AS v FROM matrix_rows GROUP BY label, "row"),
     unnest(v) WITH ORDINALITY AS c(value, col)
WHERE c.value <> 0 OR isnan(c.value)
