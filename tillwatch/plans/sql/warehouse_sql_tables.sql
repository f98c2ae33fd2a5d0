-- Each cell is a column's name, type and value. Unlike the job, this describes only tables that have rows.
WITH cells(table_name, cell) AS (
    SELECT 'card_transactions', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM card_transactions)
    UNION ALL
    SELECT 'card_member', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM card_member)
    UNION ALL
    SELECT 'member_score', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM member_score)
    UNION ALL
    SELECT 'card_score', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM ({{card_score}}))
    UNION ALL
    SELECT 'card_last_ten_transactions', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM (SELECT card_id, amount, postcode, transaction_dt, status FROM ({{last_n_genuine}})))
    UNION ALL
    SELECT 'card_ucl', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM (SELECT card_id, ucl FROM ({{card_ucl}})))
    UNION ALL
    SELECT 'card_zipcode', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM (SELECT card_id, postcode, transaction_dt FROM ({{last_location}})))
    UNION ALL
    SELECT 'card_transactions_lookup', unnest([*COLUMNS(*)])
    FROM (SELECT [alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR]
          FROM (SELECT card_id, ucl, l.postcode, transaction_dt, score
          FROM ({{card_profile}}) JOIN ({{last_location}}) l USING (card_id))))
SELECT table_name, cell[1] AS column_name,
       CASE cell[2] WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT' ELSE cell[2] END AS data_type,
       count(*) AS row_count, count(*) - count(cell[3]) AS null_count,
       CASE WHEN data_type != 'DOUBLE' THEN count(DISTINCT cell[3]) END AS distinct_count
FROM cells GROUP BY table_name, column_name, data_type
