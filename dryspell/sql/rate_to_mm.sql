-- Rain rate to mm per month on the 1991 day basis.
WITH accepted AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (
      PARTITION BY f.grid_id, f.x_off, f.y_off, f.stream, f.init_date, f.member, f.forecast_month
      ORDER BY f.received_ts DESC, f.field_id DESC) AS rn
    FROM ensemble_fields f
    JOIN (SELECT grid_id, x_off, y_off, max(len(vals)) AS tile_len FROM ensemble_fields GROUP BY ALL) t
      USING (grid_id, x_off, y_off)
    WHERE len(f.vals) = t.tile_len) WHERE rn = 1
),
cells AS (
  SELECT a.grid_id, a.stream, a.init_date, a.member, a.forecast_month,
         a.forecast_month - 1 AS lead_time,
         a.x_off + p.pos % a.width AS x, a.y_off + p.pos // a.width AS y,
         d.lon0 + (a.x_off + p.pos % a.width) * d.dx AS lon,
         d.lat0 + (a.y_off + p.pos // a.width) * d.dy AS lat,
         CASE WHEN isnan(a.vals[p.pos + 1]) THEN NULL ELSE a.vals[p.pos + 1] END AS tprate
  FROM accepted a
  CROSS JOIN LATERAL (SELECT unnest(range(0, len(a.vals))) AS pos) p
  JOIN domains d ON d.grid_id = a.grid_id
),
mm AS (
  SELECT c.*, c.tprate * day(last_day(make_date(1991, ((month(c.init_date) + c.forecast_month - 2) % 12) + 1, 1)))
         * 24 * 60 * 60 * 1000 AS mm
  FROM cells c
),
settings AS (
  SELECT country, tercile_q, p_min,
         CASE model WHEN 'seasonal_rainfall_forecast_3m' THEN 3 WHEN 'seasonal_rainfall_forecast' THEN 1 END AS window_months
  FROM country_config
),
model AS (
  SELECT m.*, s.tercile_q, s.p_min, s.window_months,
         CASE WHEN s.window_months = 3 THEN
           sum(CASE WHEN m.forecast_month >= 3 THEN m.mm END) OVER (
             PARTITION BY m.grid_id, m.stream, m.init_date, m.member, m.x, m.y
             ORDER BY m.forecast_month RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING)
         ELSE m.mm END AS value
  FROM mm m JOIN domains d ON d.grid_id = m.grid_id JOIN settings s ON s.country = d.country
  WHERE s.window_months IS NOT NULL
)
SELECT grid_id, stream, init_date, member, forecast_month, x, y, mm FROM mm
