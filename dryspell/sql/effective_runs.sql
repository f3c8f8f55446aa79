-- One run per country and month: latest request, then greatest id.
SELECT country, run_month, request_id, requested_ts, stages, scenario, n_requests FROM (
  SELECT country, CAST(strptime(run_month || '-01', '%Y-%m-%d') AS DATE) AS run_month, request_id, requested_ts,
         stages, scenario,
         count(DISTINCT request_id) OVER (PARTITION BY country, run_month) AS n_requests,
         row_number() OVER (PARTITION BY country, run_month ORDER BY requested_ts DESC, request_id DESC) AS rn
  FROM run_requests) WHERE rn = 1
