"""Tests for JSON payload parsing. Payloads are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal

import pytest

from schoolsignal.functions.payloads import is_malformed
from schoolsignal.operators.payload_fields import (
    TRANSFER_FIELDS,
    extract_network_fields,
    extract_transfer_fields,
)
from tests.helpers import create_df, collect_records
from tests.samples import make_transfer_result, with_sequential_ids, results

INVALID_JSON = [
    "",
    " ",
    '{"City":"A","Host":"pro',
    '{"City":"A"',
    '{"City":"A"}}',
    '{"City":"A"}]',
    '{"City":"A"}]}',
    '{"City":"A"} tail',
    '{"City":"A"}{"City":"B"}',
    '{"City":"A"},{"City":"B"}',
    '{"City":"A","Port":NaN}',
    '{"Port":tru,"City":"A"}',
    "{'City':'A'}",
]


def flatten(spark, column, payloads):
    raw_df = create_df(
        spark,
        "measurements",
        with_sequential_ids({column: payload} for payload in payloads),
    )
    fields_df = extract_network_fields(raw_df).join(
        extract_transfer_fields(raw_df), "measurement_id"
    )
    return collect_records(fields_df.orderBy("measurement_id"))


def test_invalid_or_non_object_json_yields_null(spark):
    rows = flatten(
        spark, "server_info", [*INVALID_JSON, None, "null", "7", '[{"City":"A"}]']
    )
    assert {row["server_location"] for row in rows} == {None}


def test_is_malformed_flags_only_non_null_invalid_json(spark):
    valid_payloads = [None, "null", "7", '"text"', "[]", ' {"a": 1, "a": 2} ']
    payloads_df = create_df(
        spark, "t string", [(payload,) for payload in INVALID_JSON + valid_payloads]
    )
    actual = [
        row["bad"]
        for row in collect_records(payloads_df.select(is_malformed("t").alias("bad")))
    ]
    assert actual == [True] * len(INVALID_JSON) + [False] * len(valid_payloads)


def test_strings_are_unescaped_and_otherwise_unchanged(spark):
    payload = (
        '{"ISP":" Caf\\u00e9 \\"Net\\" ","ASN":64500,"ip":"192.0.2.1","Country":null}'
    )
    (row,) = flatten(spark, "client_info", [payload])
    assert (row["detected_isp_raw"], row["detected_isp_asn"]) == (
        ' Café "Net" ',
        "64500",
    )
    assert (row["detected_isp_ip_address"], row["client_country"]) == (None, None)


def test_integer_fields_accept_only_valid_integers(spark):
    raw_values = [
        "72",
        '"72"',
        '"-3"',
        "72.0",
        "72.2",
        '" 72"',
        '"n/a"',
        "true",
        "3000000000",
        "[72]",
    ]
    rows = flatten(
        spark,
        "wifi_connections",
        [f'[{{"ssid":"s","txRate":{v}}}]' for v in raw_values],
    )
    assert [row["detected_wifi_tx_rate"] for row in rows] == [72, 72, -3] + [None] * 7
    assert {row["detected_wifi_ssid"] for row in rows} == {"s"}


def test_only_first_wifi_network_is_extracted(spark):
    payloads = [
        '[{"ssid":"a","signalLevel":-55.505},{"ssid":"b"},5]',
        "[]",
        '{"ssid":"a"}',
    ]
    rows = flatten(spark, "wifi_connections", payloads)
    assert [row["detected_wifi_ssid"] for row in rows] == ["a", None, None]
    assert rows[0]["detected_wifi_signal"] == Decimal("-55.51")


def test_each_results_schema_populates_its_own_columns(spark):
    counters = {"BytesAcked": 9, "Lost": 1, "BytesRetrans": 20, "BytesSent": 900}
    download = make_transfer_result() | {"LastServerMeasurement": {"TCPInfo": counters}}
    nested_payload = json.dumps(
        {"NDTResult": {"S2C": download, "C2S": make_transfer_result()}}
    )
    populated_fields = [
        {name for name in TRANSFER_FIELDS if row[name] is not None}
        for row in flatten(spark, "results", [results(download), nested_payload])
    ]
    loss_fields = {"s2c_lost", "s2c_bytes_retrans", "s2c_bytes_sent"}
    assert populated_fields == [set(TRANSFER_FIELDS) - loss_fields, loss_fields]


def test_snapshot_is_json_string_or_null_when_missing(spark):
    snapshots = [{"TCPInfo": {"State": 1}}, {}, None, "done"]
    transfers = [{"LastServerMeasurement": snapshot} for snapshot in snapshots] + [
        {"Other": 1}
    ]
    actual = [
        row["s2c_final_snapshot"]
        for row in flatten(spark, "results", map(results, transfers))
    ]
    assert [json.loads(text) for text in actual[:-1]] == snapshots
    assert actual[-1] is None


def test_type_mismatch_nulls_only_affected_field(spark):
    transfers = [
        make_transfer_result(seconds)
        for seconds in ("9.5", "unknown", "NaN", "1d", None)
    ]
    nonconforming_transfer = make_transfer_result() | {"LastClientMeasurement": "lost"}
    rows = flatten(spark, "results", map(results, [*transfers, nonconforming_transfer]))
    assert [row["s2c_elapsed_time"] for row in rows] == [9.5] + [None] * 5
    assert {(row["s2c_bytes_acked"], row["c2s_elapsed_time"]) for row in rows} == {
        (50_000, 10.0)
    }


@pytest.mark.parametrize("sent", [{"n": "x"}, [1, 2], 72.0, True])
def test_string_and_integer_fields_reject_other_types(spark, sent):
    network = dict.fromkeys(
        ["ssid", "model", "quality", "txRate", "channel", "frequency"], sent
    )
    counters = dict.fromkeys(["BytesAcked", "Lost", "BytesRetrans", "BytesSent"], sent)
    download = {"LastServerMeasurement": {"TCPInfo": counters}}
    base_payloads = {
        "server_info": {"City": sent},
        "client_info": dict.fromkeys(["ISP", "ASN", "IP", "Country"], sent),
        "wifi_connections": [network],
        "results": {"NDTResult.S2C": download, "NDTResult": {"S2C": download}},
    }
    nonconforming_payloads = base_payloads | {
        "wifi_connections": [network, 5],
        "results": base_payloads["results"] | {"NDTResult.C2S": "lost"},
    }
    rows = (
        {name: json.dumps(payloads[name]) for name in payloads}
        for payloads in (base_payloads, nonconforming_payloads)
    )
    raw_df = create_df(spark, "measurements", with_sequential_ids(rows))
    for row in collect_records(
        extract_network_fields(raw_df).join(
            extract_transfer_fields(raw_df), "measurement_id"
        )
    ):
        populated_fields = {name for name, value in row.items() if value is not None}
        assert populated_fields == {"measurement_id", "s2c_final_snapshot"}


def test_json_like_strings_and_large_integers_are_preserved(spark):
    (row,) = flatten(
        spark, "client_info", [json.dumps({"ISP": "[1,2]", "ASN": 10**25 + 1})]
    )
    assert (row["detected_isp_raw"], row["detected_isp_asn"]) == (
        "[1,2]",
        str(10**25 + 1),
    )
