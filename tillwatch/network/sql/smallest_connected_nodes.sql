-- For every node of the enclosing statement's two-way `edges` (a, b), the smallest node it is connected to.
WITH RECURSIVE labels(node, smallest) USING KEY (node) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT edges.b, min(changed.smallest)
    FROM labels changed JOIN edges ON edges.a = changed.node JOIN recurring.labels known ON known.node = edges.b
    WHERE changed.smallest < known.smallest
    GROUP BY edges.b)
SELECT * FROM labels
