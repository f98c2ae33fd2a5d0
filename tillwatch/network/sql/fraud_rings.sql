WITH links AS (
    SELECT {kind: 'card', id: card_id} AS card, {kind: 'terminal', id: pos_id} AS terminal
    FROM card_transactions WHERE status = 'FRAUD' AND card_id IS NOT NULL AND pos_id IS NOT NULL
    GROUP BY card_id, pos_id HAVING count(*) >= 2),
edges AS MATERIALIZED (SELECT card AS a, terminal AS b FROM links UNION ALL SELECT terminal, card FROM links)
SELECT node.kind AS node_type, node.id AS node_id, smallest.id AS ring_id,
       count(*) FILTER (node.kind = 'card') OVER (PARTITION BY smallest) AS ring_cards,
       count(*) FILTER (node.kind = 'terminal') OVER (PARTITION BY smallest) AS ring_terminals
FROM ({{smallest_connected_nodes}})
