-- Queries of the warehouse that differ in values, comments, white space and letter case only, by total cost.
WITH tokens AS (
  SELECT *, regexp_extract_all(query_text,
    '--[^\n]*|/\*(?s:.)*?(?:\*/|\z)|''(?:[^'']|'''')*(?:''|\z)|"[^"]*(?:"|\z)|[0-9][\p{L}0-9_.]*|[\p{L}_][\p{L}0-9_]*|[^\s]') AS found
  FROM query_log WHERE database_name = 'MFG_QUALITY_DW'),
shapes AS (
  SELECT *, regexp_replace(array_to_string(list_transform(
      list_filter(found, lambda t: NOT (starts_with(t, '--') OR starts_with(t, '/*'))),
      lambda t: CASE WHEN regexp_matches(t, '^[''0-9]') THEN chr(1) WHEN starts_with(t, '"') THEN t ELSE lower(t) END), chr(2)),
    chr(1) || '(?:' || chr(2) || ',' || chr(2) || chr(1) || ')+', chr(1), 'g') AS shape
  FROM tokens)
SELECT MIN(query_id) AS query_id, arg_min(query_text, query_id) AS query_text, COUNT(*) AS runs,
       SUM(total_elapsed_time)::BIGINT AS total_elapsed_time, SUM(bytes_scanned)::BIGINT AS bytes_scanned
FROM shapes GROUP BY shape HAVING COUNT(*) > 1 ORDER BY total_elapsed_time DESC, query_id
