"""Input table schemas and model feature columns."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


COMPETITOR_COLUMNS = tuple(
    f"comp{competitor_no}_{metric}"
    for competitor_no in range(1, 9)
    for metric in ("rate", "inv", "rate_percent_diff")
)
COMPETITOR_RATE_COLUMNS = tuple(
    name for name in COMPETITOR_COLUMNS if name.endswith("_rate")
)

SEARCH_LOG_SCHEMA = build_schema(
    row_id=BIGINT,
    srch_id=BIGINT,
    date_time=TimestampNTZType(),
    site_id=BIGINT,
    visitor_location_country_id=BIGINT,
    visitor_hist_starrating=DOUBLE,
    visitor_hist_adr_usd=DOUBLE,
    prop_country_id=BIGINT,
    prop_id=BIGINT,
    prop_starrating=INT,
    prop_review_score=DOUBLE,
    prop_brand_bool=INT,
    prop_location_score1=DOUBLE,
    prop_location_score2=DOUBLE,
    prop_log_historical_price=DOUBLE,
    position=INT,
    price_usd=DOUBLE,
    promotion_flag=INT,
    srch_destination_id=BIGINT,
    srch_length_of_stay=INT,
    srch_booking_window=INT,
    srch_adults_count=INT,
    srch_children_count=INT,
    srch_room_count=INT,
    srch_saturday_night_bool=INT,
    srch_query_affinity_score=DOUBLE,
    orig_destination_distance=DOUBLE,
    random_bool=INT,
    **dict.fromkeys(COMPETITOR_COLUMNS, DOUBLE),
    click_bool=INT,
    gross_bookings_usd=DOUBLE,
    booking_bool=INT,
)

# Known only after a result page has been shown, so absent from the scoring log.
OUTCOME_COLUMNS = ("position", "click_bool", "gross_bookings_usd", "booking_bool")
SCORING_LOG_SCHEMA = StructType(
    [field for field in SEARCH_LOG_SCHEMA if field.name not in OUTCOME_COLUMNS]
)

RANKER_NODES_SCHEMA = build_schema(
    node_id=BIGINT,
    tree_no=INT,
    is_leaf=BooleanType(),
    feature_index=BIGINT,
    threshold=DOUBLE,
    left_id=BIGINT,
    right_id=BIGINT,
    leaf_value=DOUBLE,
    gain=DOUBLE,
)

TABLE_SCHEMAS = {
    "search_log": SEARCH_LOG_SCHEMA,
    "scoring_log": SCORING_LOG_SCHEMA,
    "log_lines": build_schema(line_no=BIGINT, file_name=STRING, line_text=STRING),
    "ranking_lines": build_schema(line_no=BIGINT, line_text=STRING),
    "score_lines": build_schema(line_no=BIGINT, line_text=STRING),
    "trial_scores": build_schema(
        srch_id=BIGINT, prop_id=BIGINT, trial=STRING, prediction=DOUBLE
    ),
    "ranker_nodes": RANKER_NODES_SCHEMA,
    "feature_names": build_schema(feature_index=BIGINT, feature_name=STRING),
}

# The model features. Ranking text and saved rankers refer to them by 1-based index.
FEATURE_COLUMNS = (
    "visitor_location_country_id",
    "visitor_hist_starrating",
    "prop_country_id",
    "prop_starrating",
    "prop_review_score",
    "prop_brand_bool",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "price_usd",
    "promotion_flag",
    "srch_destination_id",
    "srch_length_of_stay",
    "srch_booking_window",
    "srch_adults_count",
    "orig_destination_distance",
    "starrating_diff",
    "usd_diff",
    "ad_vs_real",
    "booked_percentage",
    "clicked_percentage",
    "avg_comp_rate",
    "roomcount_bookwindow",
    "adultcount_childrencount",
    "bool_same_country",
)

ROW_KEYS = ("row_id", "srch_id", "prop_id")

# Hotels with equal scores are ordered by these columns, so that every ranking is deterministic.
TIE_BREAK_COLUMNS = ("prop_id", "row_id")
