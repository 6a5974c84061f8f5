"""Sales schemas for each layer."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

# Derived column names. Consumers of the gold table depend on these Portuguese names.
AGE = "idade_imovel"
RENOVATED = "foi_renovado"
BASEMENT = "tem_porao"
LOT_CLASS = "classificacao_tamanho_imovel"

# Source columns in table order, with their types after casting.
SALE_TYPES = {
    "id": LongType(),
    "date": TimestampType(),
    "price": DoubleType(),
    "bathrooms": IntegerType(),
    "bedrooms": IntegerType(),
    "sqft_living": DoubleType(),
    "sqft_lot": DoubleType(),
    "floors": DoubleType(),
    "waterfront": BooleanType(),
    "view": IntegerType(),
    "condition": DoubleType(),
    "grade": DoubleType(),
    "sqft_above": DoubleType(),
    "sqft_basement": DoubleType(),
    "yr_built": IntegerType(),
    "yr_renovated": IntegerType(),
    "zipcode": StringType(),
    "lat": DoubleType(),
    "long": DoubleType(),
    "sqft_living15": DoubleType(),
    "sqft_lot15": DoubleType(),
}
_FEATURE_TYPES = {
    AGE: IntegerType(),
    RENOVATED: BooleanType(),
    BASEMENT: BooleanType(),
    LOT_CLASS: StringType(),
}
_CHANGE_TYPES = {
    "change_id": LongType(),
    "recorded_at": TimestampType(),
    "change_type": StringType(),
}

SALE_COLUMNS = list(SALE_TYPES)

# Composite key: `id` identifies the property, so `date` is also needed to identify a sale.
SALE_KEY = ["id", "date"]


def sale_columns_except(*excluded: str) -> list[str]:
    """Return the sale columns not in `excluded`, in table order."""
    return [name for name in SALE_COLUMNS if name not in excluded]


def _build_schema(column_types: Mapping[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Columns that hold a plain unsigned number and have no dedicated validation rule.
PLAIN_NUMBER_COLUMNS = sale_columns_except(
    "id", "date", "price", "waterfront", "view", "long"
)

RAW_SCHEMA = _build_schema(dict.fromkeys(SALE_COLUMNS, StringType()))
QUARANTINE_SCHEMA = _build_schema(dict.fromkeys([*SALE_COLUMNS, "rule"], StringType()))
TYPED_SCHEMA = _build_schema(SALE_TYPES)
CHANGE_SCHEMA = _build_schema(_CHANGE_TYPES | SALE_TYPES)
SERVING_SCHEMA = _build_schema(SALE_TYPES | _FEATURE_TYPES)
SILVER_SCHEMA = _build_schema(SALE_TYPES | _FEATURE_TYPES | {"floors": IntegerType()})
GOLD_TABLE_SCHEMA = _build_schema(
    SALE_TYPES
    | _FEATURE_TYPES
    | {"zipcode": VarcharType(20), LOT_CLASS: VarcharType(15)}
)
