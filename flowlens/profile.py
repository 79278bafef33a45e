"""Default profile: column names, class names and thresholds of the flow data.

Every operator takes these as parameters; the values below are the defaults
used for flow exports of the capture tool.
"""

from __future__ import annotations

# Label of normal traffic.
BENIGN = "BENIGN"

# Raw labels left out of the multiclass model (too rare to learn).
EXCLUDED_CLASSES = ("Infiltration", "Heartbleed")

# The three web attacks are merged into one model class.
WEB_ATTACK_PREFIX = "Web Attack -"
WEB_ATTACK_CLASS = "Web Attack"

# Capture files whose name starts with this prefix form the normal baseline.
BASELINE_PREFIX = "Monday"

# Anomaly budgets in percent and the manifest column holding each cut-off.
BUDGETS = (0.5, 1.0, 2.0)
BUDGET_CUTOFF_COLUMN = {0.5: "cutoff_0_5", 1.0: "cutoff_1", 2.0: "cutoff_2"}

# Cleaning rules.
RATE_COLUMNS = ("flow_bytes_s", "flow_packets_s")
DURATION_COLUMN = "flow_duration"
SENTINEL_COLUMNS = ("init_win_bytes_forward", "init_win_bytes_backward")
SENTINEL_VALUE = -1
FLAG_SUFFIX = "_no_aplica"

# Identifier columns that are never measures.
ID_COLUMNS = ("flow_id", "file_id", "row_no", "row_id", "line_id", "fold")

# Representatives preferred when a group of correlated features is pruned.
PREFERRED_REPRESENTATIVES = (
    "total_fwd_packets",
    "flow_iat_max",
    "bwd_packet_length_mean",
    "total_length_of_fwd_packets",
    "fwd_packet_length_mean",
    "flow_duration",
    "flow_packets_s",
    "fwd_packet_length_max",
)

# Identifier feature dropped by the port ablation.
PORT_FEATURE = "destination_port"

# Gate on the Bot class and the binary verdict threshold.
GATE_CLASS = "Bot"
GATE_THRESHOLD = 0.999
ATTACK_THRESHOLD = 0.5

# Cell texts read as missing values in uploaded batches.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Header of the label column in raw captures.
LABEL_HEADER = "Label"

# Minority classes whose precision-recall curves are reported.
PR_CURVE_CLASSES = ("Bot", "Web Attack", "SSH-Patator", "DoS Slowhttptest", "DoS slowloris")

# Default per-label quotas of the attack-rich demo file (499 rows).
DEMO_QUOTAS = {
    "BENIGN": 300,
    "DoS Hulk": 40,
    "DDoS": 30,
    "PortScan": 30,
    "Bot": 20,
    "DoS GoldenEye": 15,
    "Web Attack - Brute Force": 12,
    "FTP-Patator": 10,
    "SSH-Patator": 10,
    "DoS slowloris": 10,
    "DoS Slowhttptest": 10,
    "Web Attack - XSS": 6,
    "Infiltration": 3,
    "Web Attack - Sql Injection": 2,
    "Heartbleed": 1,
}

# Measure columns of the consolidated flow table, in storage order (capture-tool
# header names lower-cased, runs of other characters than letters and digits made '_').
MEASURES = (
    "destination_port",
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "fwd_packet_length_max",
    "fwd_packet_length_mean",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_mean",
    "flow_iat_std",
    "flow_iat_max",
    "fwd_iat_total",
    "fwd_header_length",
    "bwd_header_length",
    "fwd_packets_s",
    "bwd_psh_flags",
    "syn_flag_count",
    "ack_flag_count",
    "psh_flag_count",
    "down_up_ratio",
    "avg_fwd_segment_size",
    "fwd_avg_bytes_bulk",
    "subflow_fwd_bytes",
    "init_win_bytes_forward",
    "init_win_bytes_backward",
    "min_seg_size_forward",
    "active_mean",
    "idle_std",
)

# Floating-point measures (the others are integers).
FLOAT_MEASURES = (
    "fwd_packet_length_mean",
    "bwd_packet_length_mean",
    "flow_bytes_s",
    "flow_packets_s",
    "flow_iat_mean",
    "flow_iat_std",
    "fwd_packets_s",
    "avg_fwd_segment_size",
    "active_mean",
    "idle_std",
)

# Integer measures stored as 64-bit (the other integer measures are 32-bit).
BIGINT_MEASURES = (
    "flow_duration",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "flow_iat_max",
    "fwd_iat_total",
    "fwd_header_length",
    "bwd_header_length",
    "subflow_fwd_bytes",
)


def measure_type(name: str) -> str:
    """Storage type of a measure of the consolidated flow table."""
    if name in FLOAT_MEASURES:
        return "double"
    if name in BIGINT_MEASURES:
        return "bigint"
    return "int"
