"""Input table schemas and schema validation."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a source column is missing or has the wrong data type."""


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PAYMENT_FIELDS = {
    "tr_date": TimestampNTZType(),
    "tr_merchant": StringType(),
    "tr_description": StringType(),
    "tr_amount": DoubleType(),
}
PAYMENT_COLUMNS = tuple(_PAYMENT_FIELDS)

TABLE_SCHEMAS = {
    "card_transactions": _build_struct(
        tr_id=LongType(),
        **_PAYMENT_FIELDS,
        card_id=LongType(),
        posted_at=TimestampNTZType(),
    ),
    "transaction_corrections": _build_struct(
        correction_id=LongType(),
        tr_id=LongType(),
        corrected_at=TimestampNTZType(),
        change_kind=StringType(),
        **_PAYMENT_FIELDS,
    ),
    "training_lines": _build_struct(
        line_id=LongType(), tr_merchant=StringType(), line_text=StringType()
    ),
    "narrative_requests": _build_struct(
        request_id=LongType(), requested_at=TimestampNTZType(), input_text=StringType()
    ),
    "prediction_log": _build_struct(
        log_id=LongType(),
        run_id=StringType(),
        scored_at=TimestampNTZType(),
        target_merchant=StringType(),
        predicted_label=StringType(),
    ),
    "merchants": _build_struct(
        merchant_id=LongType(), merchant_name=StringType(), trade=StringType()
    ),
    "merchant_rates": _build_struct(
        entry_id=LongType(), tr_merchant=StringType(), sample_rate=DoubleType()
    ),
    "model_runs": _build_struct(
        run_id=StringType(),
        trained_at=TimestampNTZType(),
        params=_build_struct(
            lr=DoubleType(),
            dim=IntegerType(),
            epochs=IntegerType(),
            word_ngrams=IntegerType(),
            min_count=IntegerType(),
        ),
    ),
}


def get_table_schema(table: str, columns: Sequence[str] = ()) -> StructType:
    """Return an input table's schema, optionally restricted to ``columns`` in the given order."""
    schema = TABLE_SCHEMAS[table]
    return StructType([schema[name] for name in columns]) if columns else schema


def validate_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
