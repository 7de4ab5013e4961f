"""Schemas of the raw tables. All timestamps are in UTC."""

from __future__ import annotations

from collections.abc import Mapping

# Valid values of measurements.test_source: the installed app and server-side tests.
TEST_SOURCES = APP, SERVER_SIDE = "App", "MLab"
# JSON columns of the measurements table.
PAYLOAD_COLUMNS = ("results", "client_info", "server_info", "wifi_connections")
# Composite key for a device in tests and pings: one app installation at one school.
DEVICE_KEY = ("school_uid", "browser_id")

SCHEMAS: dict[str, dict[str, str]] = {
    # One row per speed test. Speeds are in kbps, latency in ms and volumes in bytes.
    "measurements": {
        "id": "bigint",
        "test_source": "string",
        "school_uid": "string",
        "school_id_govt": "string",
        "created_at": "timestamp",
        "download": "double",
        "upload": "double",
        "latency": "double",
        "data_downloaded": "bigint",
        "data_uploaded": "bigint",
        "data_usage": "bigint",
        "results": "string",
        "client_info": "string",
        "server_info": "string",
        "wifi_connections": "string",
        "app_version": "string",
        "notes": "string",
        "browser_id": "string",
        "device_hardware_id": "string",
        "installed_path": "string",
        "windows_username": "string",
    },
    # One row per connectivity check. checked_at is event time (device clock); created_at is ingestion time.
    "pings": {
        "id": "bigint",
        "checked_at": "timestamp",
        "is_connected": "boolean",
        "error_message": "string",
        "school_uid": "string",
        "app_local_uuid": "string",
        "browser_id": "string",
        "created_at": "timestamp",
        "latency": "double",
    },
    # One row per attempt to register an installation. user_id is called browser_id in other tables.
    "registrations": {
        "school_uid": "string",
        "user_id": "string",
        "device_hardware_id": "string",
        "mac_address": "string",
        "app_version": "string",
        "created": "string",
        "created_at": "timestamp",
        "is_active": "boolean",
        "installed_path": "string",
        "windows_username": "string",
        "wifi_connections": "string",
    },
    # The operational school registry. Uses soft deletes: a row is active while deleted is null.
    "schools": {
        "id": "bigint",
        "school_uid": "string",
        "external_id": "string",
        "school_name": "string",
        "country_id": "bigint",
        "country_code": "string",
        "admin_1_name": "string",
        "admin_2_name": "string",
        "admin_3_name": "string",
        "admin_4_name": "string",
        "created": "timestamp",
        "connectivity_status": "string",
        "last_weekly_status_id": "bigint",
        "rt_registrations": (
            "array<struct<rt_registered:boolean,rt_registration_date:timestamp,deleted:timestamp>>"
        ),
        "deleted": "timestamp",
    },
    # One row per weekly or daily status record from the public map.
    "school_status": {
        "id": "bigint",
        "school_id": "bigint",
        "cadence": "string",
        "iso_year": "int",
        "iso_week": "int",
        "connectivity": "boolean",
        "created": "timestamp",
        "deleted": "timestamp",
    },
    # One row per school, as reported by its government. Distances are in km, the benchmark in Mbps.
    "school_master": {
        "school_uid": "string",
        "iso3_code": "string",
        "school_id_govt": "string",
        "school_name": "string",
        "school_establishment_year": "int",
        "latitude": "double",
        "longitude": "double",
        "admin1": "string",
        "admin2": "string",
        "education_level": "string",
        "school_area_type": "string",
        "school_funding_type": "string",
        "connectivity": "string",
        "connectivity_rt": "string",
        "connectivity_type_govt": "string",
        "cellular_coverage_availability": "string",
        "cellular_coverage_type": "string",
        "electricity_availability": "string",
        "fiber_node_distance": "double",
        "nearest_lte_distance": "double",
        "schools_within_1km": "int",
        "pop_within_1km": "int",
        "num_students": "int",
        "num_computers": "int",
        "download_speed_benchmark": "double",
    },
    # One row per entry in a manually maintained list: funding, canton, credit or province.
    "school_lists": {
        "list_name": "string",
        "school_uid": "string",
        "school_id_govt": "string",
        "school_name": "string",
        "tag_value": "string",
        "fund_tax_exempt": "string",
        "fund_install": "string",
    },
    # One row per period summary from a provider feed. Speeds are in Mbps, traffic in MB.
    "qos": {
        "iso3_code": "string",
        "school_uid": "string",
        "school_id_govt": "string",
        "provider": "string",
        "report_date": "date",
        "reported_at": "timestamp",
        "sample_count": "bigint",
        "speed_download_min": "double",
        "speed_download_mean": "double",
        "speed_download_max": "double",
        "speed_upload_min": "double",
        "speed_upload_mean": "double",
        "speed_upload_max": "double",
        "roundtrip_time_mean": "double",
        "rtt_packet_loss_pct_mean": "double",
        "inbound_traffic_sum": "double",
        "outbound_traffic_sum": "double",
    },
    # One row per router sample, in the same units as qos.
    "qos_raw": {
        "iso3_code": "string",
        "school_uid": "string",
        "school_id_govt": "string",
        "device_id": "string",
        "report_date": "date",
        "sampled_at": "timestamp",
        "speed_download": "double",
        "speed_upload": "double",
        "inbound_traffic": "double",
        "outbound_traffic": "double",
    },
    "countries": {
        "id": "bigint",
        "country_name": "string",
        "iso2": "string",
        "iso3_format": "string",
        "world_region": "string",
        "telecom_region": "string",
        "continent": "string",
    },
    "country_timezones": {
        "iso3": "string",
        "country_name": "string",
        "zone_name": "string",
    },
    # One row per commit to a country's school master. country_code is a lower-case ISO3 code.
    "master_history": {
        "country_code": "string",
        "commit_version": "bigint",
        "committed_at": "timestamp",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
