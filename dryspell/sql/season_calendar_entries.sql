-- Typed season calendar.
SELECT country, climate_region_code, trim(climate_region_name) AS climate_region_name,
       list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(trim(month_name))) AS month,
       entry_pos AS position, season,
       CAST(regexp_extract(lead_label, '^\s*(\d+)\s*-month', 1) AS INTEGER) AS lead_time
FROM season_calendar
