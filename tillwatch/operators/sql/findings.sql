-- What each message turned out to be.
SELECT seq, outcome AS finding
FROM message_outcomes
WHERE outcome IN ('FRAUD', 'GENUINE') AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY decided_at DESC, report_id DESC) = 1
