-- Portal event name per region and season.
SELECT DISTINCT country, climate_region_code, trim(climate_region_name) AS climate_region_name, season,
       CASE WHEN lower(split_part(trim(climate_region_name), '_', 1)) = 'national' THEN season || '_National'
            ELSE trim(climate_region_name) || ' ' || season || '_' || trim(climate_region_name) END AS event_name
FROM season_calendar
