"""Every query with reference SQL returns the same rows as that SQL."""

import pytest

from terroir.plans import analysis, ingest, insights, quality, reference_sql as sql, serve, streams, transform
from tests.compare import difference
from tests.conftest import data_dir

CASES = {
    "read_readings": ingest.read_readings,
    "split_local_time": ingest.split_local_time_job,
    "build_weather_dimension": ingest.build_weather_dimension,
    "missing_weather_keys": ingest.missing_weather_keys,
    "enrich_with_weather": ingest.enrich_with_weather_job,
    "numeric_value": transform.numeric_value,
    "parse_date": transform.parse_date,
    "daily_scalars": transform.daily_scalars,
    "soil_moisture_content": transform.soil_moisture_content,
    "soil_salinity": transform.soil_salinity,
    "soil_moisture_deficit": transform.soil_moisture_deficit,
    "water_stress_index": transform.water_stress_index,
    "gdd": transform.gdd,
    "soil_moisture_depletion_rate": transform.soil_moisture_depletion_rate,
    "probe_depletion_rate": transform.probe_depletion_rate,
    "average_soil_moisture_content": transform.average_soil_moisture_content,
    "cumulative_evapotranspiration": transform.cumulative_evapotranspiration,
    "cumulative_rainfall": transform.cumulative_rainfall,
    "attach_site_aggregates": transform.attach_site_aggregates,
    "build_sensor_data": transform.build_sensor_data,
    "valid_units": serve.valid_units,
    "irrigation_status": insights.irrigation_status,
    "water_stress_flag": insights.water_stress_flag,
    "alerts": insights.alerts,
    "site_daily_alerts": insights.site_daily_alerts,
    "site_daily": insights.site_daily,
    "running_etc": insights.running_etc,
    "running_rainfall": insights.running_rainfall,
    "moisture_variability": insights.moisture_variability,
    "site_daily_water_balance": insights.site_daily_water_balance,
    "reject_lookup_requests": serve.reject_lookup_requests,
    "tumbling_windows": transform.tumbling_windows,
    "fetch_weather": ingest.fetch_weather,
    "parse_envelope": transform.parse_envelope,
    "flatten_envelope": transform.flatten_envelope,
    "ingest_readings": ingest.ingest_readings,
    "latest_rows": serve.latest_rows,
    "latest_rows_per_site": serve.latest_rows_per_site,
    "by_site": serve.by_site,
    "by_site_probe": serve.by_site_probe,
    "by_site_date": serve.by_site_date,
    "by_site_range": serve.by_site_range,
    "by_site_probe_date": serve.by_site_probe_date,
    "by_site_probe_range": serve.by_site_probe_range,
    "by_site_probe_date_unit": serve.by_site_probe_date_unit,
    "by_site_probe_unit_range": serve.by_site_probe_unit_range,
    "answer_lookup_requests": serve.answer_lookup_requests,
    "quarantine_corrupt_messages": transform.quarantine_corrupt_messages,
    "ets_fit": insights.ets_fit,
    "ets_forecast": insights.ets_forecast,
    "reading_quality": quality.reading_quality,
    "late_messages": quality.late_messages,
    "moisture_with_temperature": analysis.moisture_with_temperature,
    "alert_dry_spells": analysis.alert_dry_spells,
    "site_name_history": analysis.site_name_history,
    "readings_drilldown": analysis.readings_drilldown,
}

# Streaming jobs whose drained result equals a batch query's reference SQL.
STREAM_CASES = {
    "read_message_stream": (streams.read_message_stream, sql.READ_MESSAGE_STREAM),
    "stream_alerts": (streams.stream_alerts, sql.ALERTS),
    "stream_ingest_readings": (streams.stream_ingest_readings, sql.INGEST_READINGS),
    "append_sensor_data": (transform.append_sensor_data, sql.BUILD_SENSOR_DATA),
    "readings_to_sensor_data": (ingest.readings_to_sensor_data, sql.READINGS_TO_SENSOR_DATA),
    "forecast_moisture": (insights.forecast_moisture, sql.ETS_FORECAST),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    d = data_dir(folder)
    only_spark, only_sql, n_spark, n_sql = difference(CASES[name](spark, d), d, getattr(sql, name.upper()))
    assert n_spark == n_sql
    assert not only_spark and not only_sql, (only_spark, only_sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_reference_sql(spark, name):
    d = data_dir("sf0.001")
    job, text = STREAM_CASES[name]
    only_spark, only_sql, n_spark, n_sql = difference(job(spark, d), d, text)
    assert n_spark == n_sql
    assert not only_spark and not only_sql, (only_spark, only_sql)
