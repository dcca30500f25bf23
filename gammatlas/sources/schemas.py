"""Schemas of the input tables."""

# The leading fields of every detector record, in the order they are sent.
READING_TYPES = {
    "detector_id": "string",
    "lat": "double",
    "lon": "double",
    "gamma_cps": "int",
    "neutron_cps": "int",
    "epoch_s": "bigint",
}
READING_COLUMNS = tuple(READING_TYPES)

# Columns included in exports.
EXPORT_COLUMNS = ("detector_id", "lat", "lon", "gamma_cps", "epoch_s")

# In a full record, the leading fields are followed by counts for energy channels 0 to 4096.
SPECTRUM_CHANNELS = 4097

READINGS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in READING_TYPES.items()
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "spectral_readings": f"{READINGS_SCHEMA}, spectrum array<int>",
    "upload_lines": "file_name string, line_no bigint, received_at timestamp_ntz, raw_text string",
    "map_points": "x double, y double",
    "map_boxes": "x1 double, y1 double, x2 double, y2 double",
    "target_sites": "site_id bigint, lat double, lon double",
    "survey_zones": "zone_id bigint, zone_name string, ring array<struct<lat double, lon double>>",
    "daily_weather": "obs_date date, weather string",
    "source_trials": (
        "trial_id bigint, south double, north double, west double, east double, "
        "start_s bigint, end_s bigint"
    ),
}
