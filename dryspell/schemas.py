"""Fixed schemas of the input tables; nothing is inferred from the files."""

INPUTS = {
    "ensemble_fields": (
        "field_id bigint, grid_id string, stream string, init_date date, member int, "
        "forecast_month int, x_off int, y_off int, width int, vals array<double>, "
        "received_ts timestamp"
    ),
    "domains": (
        "grid_id string, country string, kind string, lon0 double, lat0 double, "
        "dx double, dy double, nx int, ny int, nodata double"
    ),
    "population_tiles": (
        "tile_id bigint, grid_id string, x_off int, y_off int, width int, vals array<double>"
    ),
    "boundaries": (
        "feature_id bigint, country string, adm_level int, pcode string, name string, "
        "parent_pcode string, geometry array<array<array<array<double>>>>"
    ),
    "region_mapping": (
        "country string, adm2_name string, adm2_pcode string, adm1_pcode string, "
        "climate_region string, climate_region_code int"
    ),
    "country_config": (
        "country string, admin_levels array<int>, model string, p_min double, "
        "area_min double, tercile_q double, alert_mode string, "
        "alert_levels array<struct<alert_class:string,threshold:double>>, portal_switch string"
    ),
    "season_calendar": (
        "country string, climate_region_code int, climate_region_name string, "
        "month_name string, entry_pos int, season string, lead_label string"
    ),
    "run_requests": (
        "request_id bigint, country string, run_month string, requested_ts timestamp, "
        "stages string, scenario string"
    ),
    "scenario_thresholds": "scenario string, p_min_grid double, p_min_admin double",
}

_RECORD = "kind string, record_id string, country string, run_month date, run_ts timestamp, request_id long"
_FORECAST = "climate_region_code int, adm_level int, lead_time int, likelihood double, triggered int, alert_class string"

# Stored forecasts, partitioned by country and run month.
SNAPSHOTS = {
    "region": f"{_RECORD}, {_FORECAST}, tercile_lower double, tercile_upper double",
    "admin": f"{_RECORD}, {_FORECAST}, pcode string, pop_affected long, pop_affected_perc double",
}
