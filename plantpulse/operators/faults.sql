-- Machine faults in the inspection feed: an episode ends where the next event comes more than 5 minutes later.
WITH events AS (
  SELECT DISTINCT event_ts, factory_id, line_id, machine_id, defect_type, defect_count
  FROM inspection_feed WHERE event_ts IS NOT NULL AND machine_id IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN event_ts - LAG(event_ts) OVER (PARTITION BY machine_id ORDER BY event_ts) <= INTERVAL 5 MINUTES THEN 0 ELSE 1 END AS is_start
  FROM events),
numbered AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY machine_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS episode FROM starts)
SELECT machine_id, MIN(event_ts) AS fault_start, MAX(event_ts) AS fault_end, COUNT(*) AS events, SUM(defect_count)::BIGINT AS defect_count
FROM numbered GROUP BY machine_id, episode HAVING SUM(defect_count) >= 20
