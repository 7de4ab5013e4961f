"""Flatten the JSON payloads of raw speed tests into typed columns.

Spark skips parsing a payload when none of its fields are used downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from schoolsignal.distributed.sizes import repartition_if_small
from schoolsignal.functions.payloads import (
    integer_at,
    exists_at,
    json_at,
    number_at,
    text_at,
    with_parsed_json,
)

# JSON paths in the results for each test direction: server to client (download) and client to
# server (upload). The test client writes either these dotted keys or nested ones. Loss counters
# are read from the nested form and all other fields from the dotted form.
DIRECTION_PATHS = {"s2c": '$["NDTResult.S2C"]', "c2s": '$["NDTResult.C2S"]'}
LOSS_PATH = "$.NDTResult.S2C.LastServerMeasurement.TCPInfo"

NETWORK_FIELDS = (
    "server_location",
    "detected_isp_raw",
    "detected_isp_asn",
    "detected_isp_ip_address",
    "client_country",
    "detected_wifi_ssid",
    "detected_wifi_model",
    "detected_wifi_quality",
    "detected_wifi_signal",
    "detected_wifi_tx_rate",
    "detected_wifi_channel",
    "detected_wifi_frequency",
)
TRANSFER_FIELDS = (
    "s2c_lost",
    "s2c_bytes_retrans",
    "s2c_bytes_sent",
    "s2c_elapsed_time",
    "c2s_elapsed_time",
    "s2c_bytes_acked",
    "c2s_bytes_acked",
    "s2c_final_snapshot",
    "c2s_final_snapshot",
)


def extract_network_fields(measurements: DataFrame) -> DataFrame:
    """Extract ``NETWORK_FIELDS`` per test: server, ISP and Wi-Fi network details."""
    tests = with_wifi_fields(
        with_connection_fields(repartition_if_small(measurements, "id"))
    )
    return tests.select(col("id").alias("measurement_id"), *NETWORK_FIELDS)


def extract_transfer_fields(measurements: DataFrame) -> DataFrame:
    """Extract ``TRANSFER_FIELDS`` per test: durations, bytes, loss counters and final snapshots."""
    tests = with_transfer_fields(repartition_if_small(measurements, "id"))
    return tests.select(col("id").alias("measurement_id"), *TRANSFER_FIELDS)


def with_connection_fields(tests: DataFrame) -> DataFrame:
    """Add columns parsed from ``server_info`` and ``client_info``."""
    tests = with_parsed_json(
        with_parsed_json(tests, "_server", "server_info"), "_client", "client_info"
    )
    fields = {
        "server_location": text_at("_server", "$.City"),
        "detected_isp_raw": text_at("_client", "$.ISP"),
        "detected_isp_asn": text_at("_client", "$.ASN"),
        "detected_isp_ip_address": text_at("_client", "$.IP"),
        "client_country": text_at("_client", "$.Country"),
    }
    return tests.withColumns(fields).drop("_server", "_client")


def with_wifi_fields(tests: DataFrame) -> DataFrame:
    """Add columns parsed from the first ``wifi_connections`` entry, which is the active network."""
    fields = {
        "detected_wifi_ssid": text_at("_wifi", "$[0].ssid"),
        "detected_wifi_model": text_at("_wifi", "$[0].model"),
        "detected_wifi_quality": integer_at("_wifi", "$[0].quality", "int"),
        "detected_wifi_signal": number_at(
            "_wifi", "$[0].signalLevel", "decimal(10, 2)"
        ),
        "detected_wifi_tx_rate": integer_at("_wifi", "$[0].txRate", "int"),
        "detected_wifi_channel": integer_at("_wifi", "$[0].channel", "int"),
        "detected_wifi_frequency": integer_at("_wifi", "$[0].frequency", "int"),
    }
    return (
        with_parsed_json(tests, "_wifi", "wifi_connections")
        .withColumns(fields)
        .drop("_wifi")
    )


def with_transfer_fields(tests: DataFrame) -> DataFrame:
    """Add columns parsed from ``results``, including the flags used by ``has_final_snapshot``."""
    fields = {
        "s2c_lost": integer_at("_results", f"{LOSS_PATH}.Lost", "int"),
        "s2c_bytes_retrans": integer_at("_results", f"{LOSS_PATH}.BytesRetrans"),
        "s2c_bytes_sent": integer_at("_results", f"{LOSS_PATH}.BytesSent"),
    }
    for direction, path in DIRECTION_PATHS.items():
        fields |= {
            f"{direction}_{name}": value
            for name, value in _extract_direction_fields(path).items()
        }
    return (
        with_parsed_json(tests, "_results", "results")
        .withColumns(fields)
        .drop("_results")
    )


def has_final_snapshot(tests: DataFrame, direction: str) -> Column:
    """Return whether the server reported a final measurement for ``direction``.

    Freshly parsed tests have a flag column for this, which avoids serialising and shuffling the
    snapshot JSON. Stored tests have only the JSON string.
    """
    flag_col = f"{direction}_has_snapshot"
    if flag_col in tests.columns:
        return col(flag_col)
    return col(f"{direction}_final_snapshot").isNotNull()


def _extract_direction_fields(path: str) -> dict[str, Column]:
    # A non-object snapshot, such as a JSON null, still counts as present.
    snapshot_path = f"{path}.LastServerMeasurement"
    return {
        "elapsed_time": number_at(
            "_results", f"{path}.LastClientMeasurement.ElapsedTime"
        ),
        "bytes_acked": integer_at(
            "_results", f"{path}.LastServerMeasurement.TCPInfo.BytesAcked"
        ),
        "has_snapshot": exists_at("_results", snapshot_path),
        "final_snapshot": json_at("_results", snapshot_path),
    }
