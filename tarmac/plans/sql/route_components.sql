-- Connected components of the undirected route network, labelled by their smallest code.
WITH RECURSIVE e AS (
  SELECT Origin AS a, Dest AS b FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  UNION SELECT Dest, Origin FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL
), reach(node, other) AS (
  SELECT DISTINCT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
), lab AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS airport, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM lab
