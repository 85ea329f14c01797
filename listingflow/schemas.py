"""Declared schemas of the six raw sources and the advert column list.

Staging pins these column lists: a new source column is ignored and a
missing one is an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()

# The 70 advert columns of the scraper's element list, in source order.
ADVERT_FIELDS = [
    ("property_code", L), ("thumbnail", S), ("external_reference", S), ("num_photos", L),
    ("price", D), ("property_type", S), ("operation", S), ("size", D), ("rooms", L),
    ("bathrooms", L), ("address", S), ("province", S), ("municipality", S), ("country", S),
    ("location_id", S), ("latitude", D), ("longitude", D), ("show_address", B), ("url", S),
    ("description", S), ("has_video", B), ("status", S), ("new_development", B),
    ("favourite", B), ("new_property", B), ("contact_info__commercial_name", S),
    ("contact_info__phone1__phone_number", S), ("contact_info__phone1__formatted_phone", S),
    ("contact_info__phone1__prefix", S),
    ("contact_info__phone1__phone_number_for_mobile_dialing", S),
    ("contact_info__phone1__national_number", S), ("contact_info__contact_name", S),
    ("contact_info__user_type", S), ("contact_info__agency_logo", S),
    ("contact_info__contact_method", S), ("contact_info__microsite_short_name", S),
    ("price_by_area", D), ("detailed_type__typology", S), ("detailed_type__sub_typology", S),
    ("suggested_texts__subtitle", S), ("suggested_texts__title", S), ("has_plan", B),
    ("has3_d_tour", B), ("has360", B), ("has_staging", B), ("urgent_visual_highlight", B),
    ("visual_highlight", B), ("top_highlight", B), ("super_top_highlight", B),
    ("preference_highlight", B), ("top_new_development", B), ("features__has_terrace", B),
    ("features__has_air_conditioning", B), ("features__has_box_room", B),
    ("features__has_garden", B), ("highlight__group_description", S),
    ("features__has_swimming_pool", B), ("price_drop_value", D), ("drop_date", TS),
    ("price_drop_percentage", D), ("parking_space__has_parking_space", B),
    ("parking_space__is_parking_space_included_in_price", B), ("floor", S), ("has_lift", B),
    ("contact_info__phone1__international_prefix", S), ("highlight_comment", S),
    ("top_plus", B), ("_dlt_parent_id", S), ("_dlt_list_idx", L), ("_dlt_id", S),
]
ADVERT_COLUMNS = [name for name, _ in ADVERT_FIELDS]

PAGE_FIELDS = [
    ("total", L), ("total_pages", L), ("actual_page", L), ("items_per_page", L),
    ("num_paginations", L), ("filter__location_name", S), ("alert_name", S),
    ("total_applied_filters", L), ("lower_range_position", L), ("upper_range_position", L),
    ("paginable", B), ("_dlt_load_id", S), ("_dlt_id", S),
]
PAGE_COLUMNS = [name for name, _ in PAGE_FIELDS]

LOAD_FIELDS = [
    ("load_id", S), ("schema_name", S), ("status", L), ("inserted_at", TS),
    ("schema_version_hash", S),
]

# The automatic duplicate finder stores integer keys; the review sheet stores text.
ADDITIONAL_FIELDS = [("property_code", L), ("duplicate_group_id", L), ("_dlt_load_id", S), ("_dlt_id", S)]
REVIEWED_FIELDS = [("property_code", S), ("duplicate_group_id", S), ("_dlt_load_id", S), ("_dlt_id", S)]
VERDICT_FIELDS = [("property_code_1", S), ("property_code_2", S), ("_dlt_load_id", S), ("_dlt_id", S)]

AUDIT_COLUMNS = ["dbt_loaded_at_utc", "dbt_job_id"]


def struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS = {
    "adverts": struct(ADVERT_FIELDS),
    "result_pages": struct(PAGE_FIELDS),
    "scrape_loads": struct(LOAD_FIELDS),
    "additional_duplicates": struct(ADDITIONAL_FIELDS),
    "upload_duplicates": struct(REVIEWED_FIELDS),
    "upload_distinct": struct(VERDICT_FIELDS),
}

# Findings of audits outside the review loop; only the matcher's evaluation reads them.
AUDITED_SCHEMAS = {
    "audited_pairs": struct([("property_code_1", L), ("property_code_2", L), ("same_home", B),
                             ("_dlt_load_id", S), ("_dlt_id", S)]),
}

# Key columns that must be read as text whatever type the loader chose.
TEXT_KEYS = {
    "upload_duplicates": ["property_code", "duplicate_group_id"],
    "upload_distinct": ["property_code_1", "property_code_2"],
}
