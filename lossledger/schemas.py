"""Explicit schemas for all stored tables. Schemas are never inferred from the files."""

COUNTRIES = "countries_orgs"
CATEGORIES = "equipment_categories"
MODELS = "equipment_types"
FACTS = "daily_losses_log"

# In dependency order: each table's foreign keys reference only earlier tables.
WAREHOUSE_TABLES = (COUNTRIES, CATEGORIES, MODELS, FACTS)

SCHEMAS = {
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "landing_pages": "url string, fetched_at timestamp_ntz, html string",
    "post_pages": "url string, attempt int, fetched_at timestamp_ntz, html string",
    "ocr_texts": "url string, attempt int, fetched_at timestamp_ntz, text string",
    "link_headers": "url string, fetched_at timestamp_ntz, last_modified string",
    "picture_files": "url string, content binary, checked_date date",
    "correction_rules": (
        "rule_id bigint, kind string, category string, model string, action_label string, "
        "link_original string, country string, new_label string"
    ),
    "legacy_csv_lines": "file_name string, line_no int, line string",
    COUNTRIES: "id bigint, full_name string",
    CATEGORIES: "id bigint, c_type string, c_eng_name string",
    MODELS: "id bigint, category_type_id bigint, series_number string, country_of_origin_id bigint",
    FACTS: (
        "conflict_id bigint, impacted_side_id bigint, impact_type string, "
        "equipment_category bigint, equipment_type bigint, source_name string, "
        "source_link_original string, source_link_final string, event_date date, "
        "loaded_at timestamp_ntz"
    ),
}


def column_types(table: str) -> dict[str, str]:
    """Return a mapping of the table's column names to data types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))
