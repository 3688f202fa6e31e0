-- Weekly 0-100 satisfaction of rated, closed sessions; weeks start on Sunday.
WITH w AS (
  SELECT CAST(closed_at AS DATE) - CAST(dayofweek(closed_at) AS INTEGER) AS week_start,
         CAST(round(sum(feedback_score) * 20.0 / count(*), 0) AS INTEGER) AS csat
  FROM chat_sessions WHERE feedback_score IS NOT NULL AND closed_at IS NOT NULL GROUP BY 1)
SELECT 'W' || CAST(row_number() OVER (ORDER BY week_start) AS VARCHAR) AS week, week_start, csat FROM w
