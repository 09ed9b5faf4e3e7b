"""Schema definitions for the raw tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


FLIGHTS = _build_schema(
    flight_id=LONG,
    fl_date=TEXT,
    quarter=INT,
    month=INT,
    day_of_month=INT,
    day_of_week=INT,
    op_unique_carrier=TEXT,
    tail_num=TEXT,
    op_carrier_fl_num=INT,
    origin_airport_id=LONG,
    origin=TEXT,
    origin_city_name=TEXT,
    origin_state_abr=TEXT,
    dest_airport_id=LONG,
    dest=TEXT,
    dest_city_name=TEXT,
    dest_state_abr=TEXT,
    crs_dep_time=INT,
    dep_time=INT,
    dep_delay=DOUBLE,
    dep_delay_new=DOUBLE,
    dep_delay_group=INT,
    dep_time_blk=TEXT,
    taxi_out=DOUBLE,
    taxi_in=DOUBLE,
    arr_delay=DOUBLE,
    air_time=DOUBLE,
    cancelled=DOUBLE,
    cancellation_code=TEXT,
    diverted=DOUBLE,
    distance=DOUBLE,
    distance_group=INT,
    carrier_delay=DOUBLE,
    weather_delay=DOUBLE,
    nas_delay=DOUBLE,
    security_delay=DOUBLE,
    late_aircraft_delay=DOUBLE,
)

WEATHER = _build_schema(
    reading_id=LONG,
    station=TEXT,
    date=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    elevation=TEXT,
    name=TEXT,
    report_type=TEXT,
    source=TEXT,
    hourly_altimeter_setting=TEXT,
    hourly_dew_point_temperature=TEXT,
    hourly_dry_bulb_temperature=TEXT,
    hourly_precipitation=TEXT,
    hourly_present_weather_type=TEXT,
    hourly_pressure_change=TEXT,
    hourly_pressure_tendency=TEXT,
    hourly_relative_humidity=TEXT,
    hourly_sky_conditions=TEXT,
    hourly_sea_level_pressure=TEXT,
    hourly_station_pressure=TEXT,
    hourly_visibility=TEXT,
    hourly_wet_bulb_temperature=TEXT,
    hourly_wind_direction=TEXT,
    hourly_wind_gust_speed=TEXT,
    hourly_wind_speed=TEXT,
    sunrise=TEXT,
    sunset=TEXT,
    awnd=TEXT,
    cdsd=TEXT,
    cldd=TEXT,
    dsnw=TEXT,
    hdsd=TEXT,
    htdd=TEXT,
    normals_cooling_degree_day=TEXT,
    normals_heating_degree_day=TEXT,
    rem=TEXT,
    received_at=TimestampNTZType(),
)

AIRPORTS = _build_schema(
    id=TEXT,
    ident=TEXT,
    type=TEXT,
    name=TEXT,
    latitude_deg=TEXT,
    longitude_deg=TEXT,
    elevation_ft=TEXT,
    continent=TEXT,
    iso_country=TEXT,
    iso_region=TEXT,
    municipality=TEXT,
    scheduled_service=TEXT,
    gps_code=TEXT,
    iata_code=TEXT,
    local_code=TEXT,
    home_link=TEXT,
    wikipedia_link=TEXT,
    keywords=TEXT,
)

STATIONS = _build_schema(
    station_id=TEXT,
    usaf=TEXT,
    wban=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    neighbor_id=TEXT,
    neighbor_name=TEXT,
    neighbor_state=TEXT,
    neighbor_call=TEXT,
    neighbor_lat=DOUBLE,
    neighbor_lon=DOUBLE,
    distance_to_neighbor=DOUBLE,
)

ZONES = _build_schema(zone=TEXT, ring=ArrayType(_build_schema(lon=DOUBLE, lat=DOUBLE)))

PREDICTIONS = _build_schema(
    flight_id=LONG,
    model_name=TEXT,
    score=DOUBLE,
    predicted_label=INT,
    predicted_minutes=DOUBLE,
)

AIRPORT_LINES = _build_schema(line_id=LONG, line=TEXT)

RAW_TABLES = {
    "flights": FLIGHTS,
    "weather": WEATHER,
    "airports": AIRPORTS,
    "stations": STATIONS,
    "zones": ZONES,
    "predictions": PREDICTIONS,
    "airport_lines": AIRPORT_LINES,
}
