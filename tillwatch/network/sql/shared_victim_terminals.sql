WITH victims AS (
    SELECT *, count(*) OVER (PARTITION BY pos_id) AS victim_count
    FROM (SELECT DISTINCT pos_id, card_id FROM card_transactions
          WHERE status = 'FRAUD' AND pos_id IS NOT NULL AND card_id IS NOT NULL))
SELECT a.pos_id AS pos_id_a, b.pos_id AS pos_id_b, a.victim_count AS victims_a, b.victim_count AS victims_b,
       count(*) AS shared_victims, count(*) / (a.victim_count + b.victim_count - count(*)) AS overlap
FROM victims a JOIN victims b ON a.card_id = b.card_id AND a.pos_id < b.pos_id
GROUP BY a.pos_id, b.pos_id, a.victim_count, b.victim_count
HAVING shared_victims >= 2
