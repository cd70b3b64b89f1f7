SELECT issue_type, n AS timed_interactions,
       ascending[(n * 50 + 99) // 100] / 60 AS p50_minutes,
       ascending[(n * 90 + 99) // 100] / 60 AS p90_minutes,
       ascending[(n * 99 + 99) // 100] / 60 AS p99_minutes
FROM (SELECT issue_type, count(*) AS n, list(secs ORDER BY secs) AS ascending
      FROM facts WHERE secs IS NOT NULL GROUP BY issue_type)
