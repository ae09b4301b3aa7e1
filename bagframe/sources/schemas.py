"""Declared schemas of the input tables. Types are never inferred from the data."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
INSTANT = TimestampType()

# Fields of a person record, in source file order.
PERSON_FIELDS: dict[str, DataType] = {
    "bag_id": LONG,
    "person_idx": INT,
    "bag_size": INT,
    "interviewer_id": LONG,
    "processing_flag": DOUBLE,
    "survey_year": INT,
    "currency_code": TEXT,
    "poverty_line_usd": INT,
    "is_adult_flag": INT,
    "annual_hours_est": INT,
    "hours_per_week": INT,
    "education_num": INT,
    "education": TEXT,
    "education_tier": TEXT,
    "year_of_birth": INT,
    "capital_gain": DOUBLE,
    "capital_loss": DOUBLE,
    "net_capital_asset": DOUBLE,
    "capital_activity_flag": INT,
    "survey_duration_mins": INT,
    "occupation": TEXT,
    "workclass": TEXT,
    "native_country": TEXT,
    "race": TEXT,
    "relationship": TEXT,
    "marital_status": TEXT,
    "sex": TEXT,
    "interview_mode": TEXT,
}
LABELLED_FIELDS = {**PERSON_FIELDS, "label": TEXT}


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLES = {
    "survey_train": _build_schema(row_id=LONG, **LABELLED_FIELDS),
    "survey_test": _build_schema(row_id=LONG, **PERSON_FIELDS),
    "survey_feed": _build_schema(
        message_id=LONG, recorded_at=INSTANT, received_at=INSTANT, **LABELLED_FIELDS
    ),
    "survey_lines": _build_schema(line_id=LONG, file_name=TEXT, line_no=INT, line=TEXT),
    "submission_template": _build_schema(bag_id=LONG, label=INT),
    "holdout_scores": _build_schema(
        row_id=LONG,
        model=TEXT,
        bag_id=LONG,
        fold=INT,
        y_true=INT,
        p0=DOUBLE,
        p1=DOUBLE,
        p2=DOUBLE,
    ),
    "stage_scores": _build_schema(
        row_id=LONG, bag_id=LONG, fold=INT, y_true=INT, p_lower=DOUBLE, p_upper=DOUBLE
    ),
    "test_scores": _build_schema(
        row_id=LONG, model=TEXT, bag_id=LONG, p0=DOUBLE, p1=DOUBLE, p2=DOUBLE
    ),
}
