"""Schemas for the input tables and conformed sales records."""

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

# Required columns of every sales file, in standard order, mapped to their conformed types.
SALE_TYPES = {
    "customer_id": "bigint",
    "store_id": "bigint",
    "product_name": "string",
    "sales_date": "date",
    "sales_person_id": "bigint",
    "price": MONEY_TYPE,
    "quantity": "int",
    "total_cost": MONEY_TYPE,
}
MANDATORY_COLUMNS = tuple(SALE_TYPES)
MANDATORY_ARRAY_EXPR = f"array({', '.join(map(repr, MANDATORY_COLUMNS))})"
SALE_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in SALE_TYPES.items())

TABLE_SCHEMAS = {
    "landing_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "landing_lines": "file_path string, line_no bigint, line_text string",
    "sales_fact": f"{SALE_SCHEMA}, payment_mode string, landed_at timestamp_ntz",
    "dim_customer": (
        "customer_id bigint, first_name string, last_name string, address string, "
        "pincode string, phone_number string, customer_joining_date date"
    ),
    "dim_store": (
        "id bigint, address string, store_pincode string, store_manager_name string, "
        "store_opening_date date, reviews string"
    ),
    "dim_sales_team": (
        "id bigint, first_name string, last_name string, manager_id bigint, is_manager string, "
        "address string, pincode string, joining_date date"
    ),
    "dim_product": (
        "id bigint, name string, current_price decimal(10,2), old_price decimal(10,2), "
        "created_date timestamp_ntz, updated_date timestamp_ntz, expiry_date date"
    ),
    "staging_ledger": (
        "id bigint, file_name string, file_location string, created_date timestamp_ntz, "
        "updated_date timestamp_ntz, status string"
    ),
}
