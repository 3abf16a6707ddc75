"""Column names and table schemas for the air-quality data."""

POLLUTANT_COLUMNS = (
    "pm2_5",
    "pm10",
    "nitric_oxide",
    "no2",
    "nox",
    "nh3",
    "co",
    "so2",
    "o3",
    "benzene",
    "toluene",
    "xylene",
)
LABEL = "aqi"
NUMERIC_COLUMNS = (*POLLUTANT_COLUMNS, LABEL)
RECORD_COLUMNS = ("city", "date_text", *NUMERIC_COLUMNS, "aqi_bucket")

# Maps each record column to its source field name in uploads and exported documents.
SOURCE_NAMES = {
    "city": "City",
    "date_text": "Date",
    "pm2_5": "PM2_5",
    "pm10": "PM10",
    "nitric_oxide": "NO",
    "no2": "NO2",
    "nox": "NOx",
    "nh3": "NH3",
    "co": "CO",
    "so2": "SO2",
    "o3": "O3",
    "benzene": "Benzene",
    "toluene": "Toluene",
    "xylene": "Xylene",
    "aqi": "AQI",
    "aqi_bucket": "AQI_Bucket",
}

# Reverse mapping, from source field name to record column.
RECORD_NAMES = {source: name for name, source in SOURCE_NAMES.items()}

# Required fields of the scoring form, in display order.
REQUIRED_POLLUTANTS = ("pm2_5", "pm10", "nitric_oxide", "no2", "so2", "o3", "co")
OPTIONAL_POLLUTANTS = tuple(
    name for name in POLLUTANT_COLUMNS if name not in REQUIRED_POLLUTANTS
)

RECORD_SCHEMA = ", ".join(
    f"{name} {'double' if name in NUMERIC_COLUMNS else 'string'}"
    for name in RECORD_COLUMNS
)
SPLIT_SCHEMA = ", ".join(f"{name} double" for name in NUMERIC_COLUMNS)
_FORM_SCHEMA = ", ".join(f"{name} string" for name in POLLUTANT_COLUMNS)

TABLE_SCHEMAS = {
    "readings": f"reading_id bigint, {RECORD_SCHEMA}",
    "late_readings": f"update_id bigint, delivered_at timestamp_ntz, {RECORD_SCHEMA}",
    "csv_files": "file_id bigint, file_name string, landed_at timestamp_ntz, file_bytes binary",
    "collection_dump": "line_id bigint, json_text string",
    "train_split": f"sample_id bigint, {SPLIT_SCHEMA}",
    "test_split": f"sample_id bigint, {SPLIT_SCHEMA}",
    "form_requests": f"request_id bigint, received_at timestamp_ntz, {_FORM_SCHEMA}, remark string",
    "deployed_trees": "tree_id bigint, features array<string>, borders array<double>, leaves array<double>",
    "prediction_log": (
        "entry_id bigint, run_id bigint, split_name string, logged_at timestamp_ntz, actual double, predicted double"
    ),
}
