"""Record layouts and fixed names shared by every job."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The six clustering features in vector slot order.
FEATURE_COLUMNS = [
    "page_length_chars",
    "num_sections",
    "num_references",
    "num_categories",
    "num_images",
    "num_infobox_rows",
]

# The twelve fields of a stored feature record, in store column order.
STORE_SCHEMA = StructType(
    [
        StructField("url_hash", StringType()),
        StructField("title", StringType()),
        StructField("url", StringType()),
        StructField("scraped_at", StringType()),
        StructField("first_paragraph", StringType()),
        StructField("page_length_chars", LongType()),
        StructField("num_sections", LongType()),
        StructField("num_references", LongType()),
        StructField("has_infobox", BooleanType()),
        StructField("num_infobox_rows", LongType()),
        StructField("num_categories", LongType()),
        StructField("num_images", LongType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
TEXT_FIELDS = ["title", "url", "url_hash", "scraped_at", "first_paragraph"]
COUNT_FIELDS = [
    "page_length_chars",
    "num_sections",
    "num_references",
    "num_infobox_rows",
    "num_categories",
    "num_images",
]

MIN_PAGE_LENGTH = 100  # cleaning keeps pages strictly longer than this
KMEANS_SEED = 42
DEFAULT_K_RANGE = range(2, 9)
DETERMINISTIC_STEPS = 10
TIMEOUT_MS = 30000  # a page load slower than this is a timeout
