WITH hits AS (
  SELECT DISTINCT s.id, f.flag_type, CAST(s.opened_at AS DATE) - CAST(dayofweek(s.opened_at) AS INTEGER) AS week_start,
         coalesce(nullif((SELECT max(province) FROM guardians g WHERE g.id = s.guardian_id), ''), 'Sin definir') AS province
  FROM message_flags f JOIN messages m ON m.id = f.message_id JOIN chat_sessions s ON s.id = m.session_id
), counted AS (
  SELECT * FROM hits WHERE week_start + 6 < DATE '2025-12-01'
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week_start), DATE '2025-11-23', INTERVAL 7 DAY)) AS DATE) AS week_start FROM counted
), filled AS (
  SELECT c.province, c.flag_type, w.week_start,
         (SELECT count(*) FROM counted h WHERE h.province = c.province AND h.flag_type = c.flag_type AND h.week_start = w.week_start) AS sessions
  FROM (SELECT DISTINCT province, flag_type FROM counted) c, weeks w
), based AS (
  SELECT a.*, (SELECT CASE WHEN count(*) = 8 THEN avg(b.sessions) END FROM filled b
               WHERE b.province = a.province AND b.flag_type = a.flag_type
                 AND b.week_start BETWEEN a.week_start - 56 AND a.week_start - 7) AS baseline
  FROM filled a
)
SELECT *, coalesce(sessions >= 5 AND sessions > 2 * baseline, false) FROM based
