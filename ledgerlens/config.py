"""The scoring job's column lists and settings, in one place.

Operators take column names as arguments; this module holds the choices the
risky-user scoring job makes, so a caller can change one list without
touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "user"
LABEL = "label"

# Raw table names: labels, two profile tables, two logs per split.
RAW_TABLES = (
    "train_label",
    "train_base",
    "testb_base",
    "train_op",
    "testb_op",
    "train_trans",
    "testb_trans",
)

# The text written for a missing profile value before encoding.
MISSING_TEXT = "\\N"
# The text that marks a missing transaction category.
MISSING_CATEGORY = "-999"

# Profile columns whose nulls become MISSING_TEXT.
FILLED_PROFILE_COLUMNS = ("sex", "balance_avg", "balance1_avg", "provider", "province", "city", "level")

# Ordinal columns where a missing value becomes the sentinel -1 instead of null.
SENTINEL_ORDINALS = ("level", "balance_avg", "balance1_avg")

# The thirteen ordinal profile columns, written as 'category N' or 'level N'.
ORDINAL_COLUMNS = (
    "level",
    "balance",
    "balance_avg",
    "balance1",
    "balance1_avg",
    "balance2",
    "balance2_avg",
    "product1_amount",
    "product2_amount",
    "product3_amount",
    "product4_amount",
    "product5_amount",
    "product6_amount",
)
ORDINAL_MAX = 49

# The eleven nominal profile columns that get dense integer codes.
NOMINAL_COLUMNS = (
    "sex",
    "provider",
    "verified",
    "regist_type",
    "agreement1",
    "agreement2",
    "agreement3",
    "agreement4",
    "province",
    "city",
    "service3",
)
# Nominal columns whose missing values read as MISSING_TEXT; the others read as 'nan'.
NOMINAL_MISSING_AS_TEXT = ("sex", "provider", "province", "city")

# Transaction categories filled with MISSING_CATEGORY and pivoted.
TRANS_CATEGORIES = ("platform", "tunnel_in", "tunnel_out", "type1", "type2")
AMOUNT_PIVOT_DIMENSIONS = ("platform", "type1", "type2", "tunnel_out", "tunnel_in")
LAST_SEEN_DIMENSIONS = ("type1", "type2")

# Columns whose distinct values per user are counted.
DISTINCT_COLUMNS = ("days_diff", "platform", "tunnel_in", "tunnel_out", "type1", "type2", "ip", "ip_3")

# Filtered amount statistics: strict day and hour thresholds, weekly slots.
DAY_WINDOWS = (15, 10, 7)
HOUR_WINDOWS = (0, 6, 10, 12, 18, 24)
WEEK_SLOTS = (0, 1, 2, 3, 4, 5, 6)

# The type1 value whose first day is a feature.
TYPE1_OF_INTEREST = "57850795aa7f1852"

# Pairwise products of profile values (a, b) -> a_x_b.
PRODUCT_PAIRS = (
    ("using_time", "service3"),
    ("using_time", "level"),
    ("using_time", "sex"),
    ("using_time", "agreement_total"),
    ("using_time", "age"),
    ("using_time", "regist_type"),
    ("using_time", "card_a_cnt"),
    ("using_time", "op1_cnt"),
    ("age", "acc_count"),
    ("age", "sex"),
    ("age", "op1_cnt"),
    ("age", "agreement3"),
    ("login_cnt_avg", "sex"),
    ("login_cnt_avg", "ip_cnt"),
    ("product7_cnt", "product7_fail_cnt"),
    ("product7_cnt", "product7_cnt"),
    ("service3", "balance_avg"),
    ("agreement_total", "login_days_cnt"),
    ("login_cnt_period1", "product6_amount"),
)

# Ratios of profile counters (a, b) -> a_per_b.
PROFILE_RATIO_PAIRS = (
    ("product7_fail_cnt", "product7_cnt"),
    ("login_cnt_period1", "login_cnt_period2"),
    ("op1_cnt", "op2_cnt"),
    ("using_time", "acc_count"),
    ("agreement_total", "acc_count"),
    ("login_cnt_period1", "acc_count"),
    ("login_cnt_period2", "acc_count"),
    ("ip_cnt", "acc_count"),
    ("login_cnt_avg", "acc_count"),
    ("login_days_cnt", "acc_count"),
    ("product7_cnt", "acc_count"),
    ("product7_fail_cnt", "acc_count"),
)

# Cross keys (a, b) -> a_b, fed to target encoding and then dropped.
CROSS_KEY_PAIRS = (
    ("city", "level"),
    ("city", "balance_avg"),
    ("city", "age"),
    ("city", "verified"),
    ("city", "agreement_total"),
    ("city", "acc_count"),
    ("province", "age"),
    ("province", "verified"),
    ("province", "acc_count"),
)
CROSS_KEYS = tuple(f"{a}_{b}" for a, b in CROSS_KEY_PAIRS)

# Columns target-encoded out of fold, in output order.
TARGET_ENCODED = (
    "province",
    "city",
    "agreement_total",
    "city_level",
    "city_balance_avg",
    "city_age",
    "city_verified",
    "city_agreement_total",
    "city_acc_count",
    "province_age",
    "province_verified",
    "province_acc_count",
)

# Columns frequency-encoded over all users.
FREQUENCY_COLUMNS = ("city", "province")

# Operation-log columns turned into behaviour embeddings.
EMBED_SOURCES = ("op_mode", "op_type")
EMBED_DIM = 10


@dataclass(frozen=True)
class BoostSettings:
    """Gradient-boosted tree settings for the cross-validated model.

    ``feature_fraction`` of the features is drawn for each split.  Of at most
    ``max_rounds`` trees those are kept that come before ``patience`` rounds
    without a better held-out AUC.
    """

    folds: int = 5
    seed: int = 2020
    step_size: float = 0.15
    max_rounds: int = 25
    patience: int = 10
    max_depth: int = 4
    feature_fraction: float = 0.4
    min_rows_per_leaf: int = 25
    max_bins: int = 32


# Many small steps: slower by about the number of rounds, for a last gain in AUC.
PATIENT_BOOST = BoostSettings(step_size=0.01, max_rounds=5000, patience=200, max_depth=8)


@dataclass(frozen=True)
class PipelineConfig:
    """Everything the scoring job needs besides the data."""

    encode_folds: int = 5
    encode_seed: int = 44
    boost: BoostSettings = field(default_factory=BoostSettings)
    top_k_features: int = 457
