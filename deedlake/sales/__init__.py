"""Domain model for property sales: schemas, validation rules and derived features."""
