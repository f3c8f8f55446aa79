-- First and last day of each requested month, and the next month's first day.
SELECT DISTINCT CAST(strptime(run_month || '-01', '%Y-%m-%d') AS DATE) AS run_month,
       CAST(strptime(run_month || '-01', '%Y-%m-%d') AS DATE) AS first_day,
       last_day(CAST(strptime(run_month || '-01', '%Y-%m-%d') AS DATE)) AS last_day,
       CAST(CAST(strptime(run_month || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH AS DATE) AS next_month
FROM run_requests
