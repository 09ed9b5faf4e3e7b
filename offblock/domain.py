"""Domain constants for the flight and weather feeds: column groups, codes, dates and fill values."""

from calendar import MONDAY, THURSDAY
from datetime import date

from offblock.operators.holidays import FixedHoliday, WeekdayHoliday

# Outcome labels, and the threshold in minutes at which a departure counts as delayed.
ON_TIME, DELAYED, CANCELLED = 0, 1, 2
DELAY_MINUTES = 15

# Columns holding the minutes of arrival delay attributed to each cause.
DELAY_CAUSES = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)

# Cancellation reasons by code.
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "aviation_system",
    "D": "security",
}

# Origin and destination prefixes, and their weather lookup offsets in hours from departure.
SIDES = ("origin", "dest")
WEATHER_OFFSET_HOURS = {"origin": -1, "dest": 2}

# The airport feed's source identifier, and a regex for the suffix of US station names.
AIRPORT_FEED = "7"
US_STATION_NAME = r"\sUS\z"

# Airports that take their weather from a call sign other than their own.
CALL_SIGN_OVERRIDES = {
    "ISN": "KISN",
    "PSE": "TJMZ",
    "PPG": "PHKO",
    "SJU": "TJIG",
    "GUM": "PASY",
}

# Numeric readings, mapped to their parsed type and missing-value sentinel.
READINGS = {
    "hourly_altimeter_setting": ("double", 99999),
    "hourly_dew_point_temperature": ("int", 9999),
    "hourly_dry_bulb_temperature": ("int", 9999),
    "hourly_precipitation": ("double", 99),
    "hourly_pressure_change": ("double", 999),
    "hourly_pressure_tendency": ("int", 999),
    "hourly_relative_humidity": ("int", 99),
    "hourly_sea_level_pressure": ("double", 99999),
    "hourly_station_pressure": ("double", 99999),
    "hourly_visibility": ("double", 999999),
    "hourly_wet_bulb_temperature": ("int", 9999),
    "hourly_wind_direction": ("int", 99999),
    "hourly_wind_gust_speed": ("int", 9999),
    "hourly_wind_speed": ("int", 99999),
}

# The all-nines codes that the source feed uses for missing readings.
MISSING_CODES = (999, 9999, 99999, 999999)

# Sky cover codes in the sky conditions string, those that include a height, and the presence flags.
SKY_CONDITIONS_COLUMN = "hourly_sky_conditions"
SKY_COVER_CODES = ("SCT", "OVC", "FEW", "BKN", "VV", "SKC", "CLR")
SKY_COVER_CODES_WITH_HEIGHT = ("FEW", "SCT", "BKN", "OVC", "VV")
SKY_COUNTS = {f"sky_{code.lower()}": code for code in SKY_COVER_CODES}
SKY_FLAGS = {
    "has_sct": ("SCT",),
    "has_ovc": ("OVC",),
    "has_few": ("FEW",),
    "has_bkn": ("BKN",),
    "has_vv": ("VV",),
    "has_clear": ("SKC", "CLR"),
}

# All observation columns of a weather report, stored as raw strings.
REPORT_STRING_COLUMNS = (
    *READINGS,
    SKY_CONDITIONS_COLUMN,
    "hourly_present_weather_type",
    "sunrise",
    "sunset",
    "awnd",
    "cdsd",
    "cldd",
    "dsnw",
    "hdsd",
    "htdd",
    "normals_cooling_degree_day",
    "normals_heating_degree_day",
)
WEATHER_FEATURES = (*READINGS, *SKY_COUNTS)

# US federal holidays, the calendar's date range and the window of affected days around a holiday.
FEDERAL_HOLIDAYS = (
    FixedHoliday("new_year", month=1, day=1),
    WeekdayHoliday("king", month=1, weekday=MONDAY, nth=3),
    WeekdayHoliday("presidents", month=2, weekday=MONDAY, nth=3),
    WeekdayHoliday("memorial", month=5, weekday=MONDAY, nth=-1),
    FixedHoliday("juneteenth", month=6, day=19, since=2021),
    FixedHoliday("independence", month=7, day=4),
    WeekdayHoliday("labor", month=9, weekday=MONDAY, nth=1),
    WeekdayHoliday("columbus", month=10, weekday=MONDAY, nth=2),
    FixedHoliday("veterans", month=11, day=11),
    WeekdayHoliday("thanksgiving", month=11, weekday=THURSDAY, nth=4),
    FixedHoliday("christmas", month=12, day=25),
)
CALENDAR_START = date(2014, 12, 31)
CALENDAR_END = date(2021, 12, 31)
HOLIDAY_RADIUS_DAYS = 2

# Severity of the pandemic's impact on air travel by UTC start date; 0 before the first phase.
PANDEMIC_PHASES = {
    date(2020, 1, 17): 1,
    date(2020, 3, 15): 4,
    date(2020, 8, 6): 3,
    date(2021, 4, 2): 2,
}

# Chronological train/validation/test split by UTC year.
FIRST_YEAR = 2015
LAST_TRAINING_YEAR = 2019
VALIDATION_YEAR = 2020
TEST_YEAR = 2021


def prefix_with_sides(names, sides=SIDES) -> list[str]:
    """Prefix weather column names with each side, origin first."""
    return [f"{side}_{name}" for side in sides for name in names]


# Sentinels for flight values that are still missing after imputation.
MISSING_TEXT = "no_data"
READING_SENTINELS = {name: sentinel for name, (_, sentinel) in READINGS.items()}
FLIGHT_SENTINELS = {
    **{
        f"{side}_{name}": sentinel
        for side in SIDES
        for name, sentinel in READING_SENTINELS.items()
    },
    **dict.fromkeys(prefix_with_sides(SKY_COUNTS), -2),
    **dict.fromkeys(
        ("tail_num", "type", *prefix_with_sides([SKY_CONDITIONS_COLUMN])), MISSING_TEXT
    ),
    "holiday": -1,
    "holiday_in2dayrange": -1,
    "elevation_ft": -9999,
}

# Model inputs, in the order of the feature vector.
CONTINUOUS_FEATURES = (
    "distance",
    *prefix_with_sides(WEATHER_FEATURES),
    "perc_delays_last1d",
    "perc_cancellation_last1d",
    "elevation_ft",
)
CATEGORICAL_FEATURES = (
    "year",
    "quarter",
    "day_of_month",
    "day_of_week",
    "distance_group",
    "holiday_in2dayrange",
    "c19",
    "op_unique_carrier",
    "type",
    "dep_time_blk",
    "origin_airport_id",
    "dest_airport_id",
)

# Readings that largely duplicate another feature and are excluded from the reduced feature set.
REDUNDANT_READINGS = (
    "hourly_dew_point_temperature",
    "hourly_pressure_change",
    "hourly_station_pressure",
    "hourly_wet_bulb_temperature",
    "hourly_wind_gust_speed",
)
