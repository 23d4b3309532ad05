"""Field layouts of the delimited extracts and the flattened tune record.

Each layout is a list of (column, kind) pairs in file order; kind is ``string``,
``int`` or ``double``. Fields are taken by position, never by header text.
"""

from __future__ import annotations

from pyspark.sql import types as T

KIND_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

# Account extract, pipe-separated.
ACCOUNT_LAYOUT = [
    ("ACCOUNT_NUMBER", "string"),
    ("FIRST_NAME", "string"),
    ("LAST_NAME", "string"),
    ("PARTNER", "string"),
]

# Device-to-account map, pipe-separated.
DEVICE_ACCOUNT_LAYOUT = [
    ("ACCOUNT_NUMBER", "string"),
    ("SERVICE_ACCOUNT_ID", "string"),
    ("PHYSICAL_DEVICE_ID", "string"),
    ("RECEIVER_ID", "string"),
]

# Household attributes shared by the profile and attribute extracts, in file order
# after the account number (and, in profiles, the receiver id).
_ATTRIBUTES = [
    ("ZIP", "int"),
    ("ZIP4", "int"),
    ("STATE", "string"),
    ("City", "string"),
    ("Courtesy_ind", "int"),
    ("ACCOUNT_STATUS", "string"),
    ("ethnic_roll_up", "string"),
    ("Total_Payment", "double"),
    ("Customer_connect_date", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("x1_platform", "string"),
    ("Dwell_type", "string"),
    ("Number_of_adults_unit", "int"),
    ("demo_fiber", "int"),
]

# Receiver profile extract, comma-separated, 18 fields.
PROFILE_LAYOUT = (
    [("ACCOUNT_NUMBER", "string"), ("RECEIVER_ID", "string")]
    + _ATTRIBUTES
    + [("test_flag", "string")]
)

# Account attribute extract, comma-separated, 16 fields.
ATTRIBUTE_LAYOUT = [("ACCOUNT_NUMBER", "string")] + _ATTRIBUTES

# Test-receiver exclusion list: only the first field is used.
EXCLUSION_LAYOUT = [("RECEIVER_ID", "string")]

_TELEMETRY_TEXT = [
    "isTestDevice", "Time", "Version", "StbIp", "mac", "PartnerId", "Make", "StbType",
    "receiverId", "Content_Type_ID",
]
_TELEMETRY_TIMINGS = [
    "TotalStartupTime", "TotalNetworkTime", "LoadBucketTime", "PreparetoPlayBucketTime",
    "PlayBucketTime", "DrmReadyBucketTime", "DecoderStreamingBucketTime",
    "SendonStreamPlayingbacktoPlayerBucketTime", "MainManifestRequestTime",
    "FirstprofileManifestRequestTime", "Firstfragmentrequesttime", "Licenserequesttime",
]
_TELEMETRY_REQUESTS = [
    ("NumberOfMainManifest", "int"),
    ("TotalCombinedTimeofMainManifestRequests", "double"),
    ("NumberOfProfileManifestRequests", "int"),
    ("TotalCombinedTimeofProfileManifestrequests", "double"),
    ("NumberofFragmentRequests", "int"),
    ("TotalCombinedTimeofFragmentrequests", "double"),
]
_TELEMETRY_FLAGS = [
    "IS_live_flag", "Needed_license_flag", "Did_ABR_switch_flag", "is_FOG_enabled",
    "isDDPlus", "isDemuxed", "assetDuration", "tuneSuccess",
]

# Daily player telemetry, comma-separated, 36 fields.
TELEMETRY_LAYOUT = (
    [(c, "string") for c in _TELEMETRY_TEXT]
    + [(c, "double") for c in _TELEMETRY_TIMINGS]
    + _TELEMETRY_REQUESTS
    + [(c, "int") for c in _TELEMETRY_FLAGS]
)

# The fourteen tune-event leaves the analysis uses, as (output name, nested path).
TUNE_LEAVES = [
    ("receiverId", "device.receiverId"),
    ("macAddress", "device.macAddress"),
    ("deviceType", "device.deviceType"),
    ("partner", "device.partner"),
    ("ipAddress", "device.ipAddress"),
    ("firmwareVersion", "device.firmwareVersion"),
    ("hostname", "header.hostname"),
    ("rawUrl", "asset.rawUrl"),
    ("companyName", "asset.companyName"),
    ("deliveryMedium", "deliveryMedium"),
    ("assetClass", "assetClass"),
    ("tuneStatus", "tuneStatus"),
    ("statusMessage", "statusMessage"),
    ("latency", "latency"),
]
TUNE_COLUMNS = [name for name, _ in TUNE_LEAVES]

# Nested tune-event schema, as delivered.
TUNE_EVENT_SCHEMA = T.StructType([
    T.StructField("header", T.StructType([
        T.StructField("uuid", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("hostname", T.StringType()),
    ])),
    T.StructField("device", T.StructType([
        T.StructField("receiverId", T.StringType()),
        T.StructField("macAddress", T.StringType()),
        T.StructField("deviceType", T.StringType()),
        T.StructField("partner", T.StringType()),
        T.StructField("ipAddress", T.StringType()),
        T.StructField("firmwareVersion", T.StringType()),
    ])),
    T.StructField("asset", T.StructType([
        T.StructField("rawUrl", T.StringType()),
        T.StructField("companyName", T.StringType()),
    ])),
    T.StructField("deliveryMedium", T.StringType()),
    T.StructField("assetClass", T.StringType()),
    T.StructField("tuneStatus", T.StringType()),
    T.StructField("statusMessage", T.StringType()),
    T.StructField("latency", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
])

# Schema of the raw line tables.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def layout_schema(layout) -> T.StructType:
    """Spark schema of a layout."""
    return T.StructType([T.StructField(c, KIND_TYPES[k]) for c, k in layout])


def layout_columns(layout) -> list[str]:
    return [c for c, _ in layout]
