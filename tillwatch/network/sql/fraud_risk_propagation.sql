WITH RECURSIVE
pairs AS (
    SELECT DISTINCT {kind: 'card', id: card_id} AS card, {kind: 'terminal', id: pos_id} AS terminal
    FROM card_transactions WHERE card_id IS NOT NULL AND pos_id IS NOT NULL),
edges AS MATERIALIZED (
    SELECT card AS node, terminal AS neighbour FROM pairs UNION ALL SELECT terminal, card FROM pairs),
degrees AS (
    SELECT node, count(*) AS links,
           node.kind = 'card'
               AND EXISTS (FROM card_transactions WHERE card_id = node.id AND status = 'FRAUD') AS is_seed
    FROM edges GROUP BY node),
nodes AS MATERIALIZED (SELECT *, if(is_seed, 1 / count(*) FILTER (is_seed) OVER (), 0) AS base FROM degrees),
steps AS (
    SELECT 0 AS step, node, links, is_seed, base AS risk FROM nodes
    UNION ALL
    SELECT step + 1, n.node, n.links, n.is_seed, 0.15 * n.base + 0.85 * sum(s.risk / s.links)
    FROM nodes n JOIN edges e ON e.node = n.node JOIN steps s ON s.node = e.neighbour
    WHERE step < 10
    GROUP BY step, n.node, n.links, n.is_seed, n.base)
SELECT node.kind AS node_type, node.id AS node_id, links, is_seed, risk FROM steps WHERE step = 10
