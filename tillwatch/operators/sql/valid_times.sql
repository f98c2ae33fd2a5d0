-- The valid time of every `text` in the enclosing statement's table `time_texts`.
-- A time is valid if printing it again gives the same text.
SELECT DISTINCT text, valid_time
FROM (
    SELECT text, unnest([try_strptime(text, '%Y-%m-%d %H:%M:%S'),
                         try_strptime(text, '%d-%m-%Y %H:%M:%S')]) AS valid_time
    FROM time_texts)
WHERE year(valid_time) >= 1
  AND text IN (strftime(valid_time, '%Y-%m-%d %H:%M:%S'), strftime(valid_time, '%d-%m-%Y %H:%M:%S'))
