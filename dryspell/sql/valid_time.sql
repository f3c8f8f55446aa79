-- Lead, valid month, label and day counts per forecast init and month.
SELECT init_date, forecast_month, forecast_month - 1 AS lead_time,
       CAST(init_date + to_months(forecast_month - 1) AS DATE) AS valid_date,
       strftime(init_date + to_months(forecast_month - 1), '%b, %Y') AS label,
       day(last_day(init_date + to_months(forecast_month - 1))) AS days,
       CAST(date_diff('day', CAST(init_date + to_months(forecast_month - 1) AS DATE),
                        CAST(init_date + to_months(forecast_month + 2) AS DATE)) AS INTEGER) AS days_3m
FROM (SELECT DISTINCT init_date, forecast_month FROM ensemble_fields WHERE stream = 'forecast')
