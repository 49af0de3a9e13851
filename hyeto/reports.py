"""The reports that the command line can write, by name. Each takes a session and a folder."""

from hyeto.models import forecasts, odds
from hyeto.plans import ingest, rebuild
from hyeto.quality import drift, polling, profiles, raw_files, readings, records
from hyeto.spatial import gap_filling, neighbours, rain_map, storms, systems
from hyeto.weather import predictability, series, summaries

REPORTS = {
    report.__name__: report
    for report in (
        drift.measure_drift,
        forecasts.rain_calibration,
        gap_filling.fill_missing_temperature,
        ingest.ingest_run_summary,
        neighbours.nearest_reporting_places,
        neighbours.neighbour_rain,
        neighbours.neighbour_temperature_check,
        odds.rain_odds_ratios,
        polling.catalog_id_mismatches,
        polling.failing_places,
        polling.missing_bronze_files,
        polling.place_identity_groups,
        polling.slug_collisions,
        predictability.measure_correlations,
        predictability.persistence_forecast_skill,
        predictability.rain_rate_by_conditions,
        profiles.approx_distinct_readings,
        profiles.approx_dominant_places,
        profiles.approx_measure_quantiles,
        rain_map.rain_map_grid,
        raw_files.payload_field_census,
        raw_files.scan_bronze_json,
        readings.label_gap_audit,
        readings.place_attribute_history,
        readings.reading_gaps,
        readings.stuck_value_runs,
        readings.temperature_outliers,
        rebuild.gold_true_next_hour,
        records.conflicting_duplicates,
        records.layer_reconciliation,
        records.reading_lateness,
        series.hourly_resample,
        series.pressure_tendency,
        series.rain_spells,
        series.rolling_rain_totals,
        series.time_to_next_rain,
        storms.storm_arrivals,
        storms.storm_tracks,
        summaries.catalog_weather_rollup,
        summaries.daily_place_summary,
        summaries.heaviest_rain_places,
        summaries.latest_conditions,
        systems.rain_systems,
    )
}


def describe_reports() -> str:
    """Each report's name, followed by what it shows."""
    return "\n".join(f"{name}\n    {REPORTS[name].__doc__}" for name in sorted(REPORTS))
