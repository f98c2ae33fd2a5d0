WITH appended AS ({{standard_verdicts}})
SELECT * FROM ({{profiles_with_verdicts}})
