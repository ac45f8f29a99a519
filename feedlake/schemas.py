"""Schema and key definitions for the stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_TEXT, _INSTANT = StringType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Feed endpoints. In silver and downstream layers, the endpoint column is named content_type.
ENDPOINTS = ("articles", "blogs", "reports")

# IDs are only unique within an endpoint, so items use a composite key of ID and endpoint.
STATE_KEY = ["item_id", "endpoint"]
ITEM_KEY = ["id", "content_type"]
FACT_KEY = ["id_content", "content_type"]
TREND_KEY = ["date_key", "topic_key"]

PAGES = _build_schema(
    page_id=_LONG,
    run_id=_TEXT,
    run_date=_DATE,
    endpoint=_TEXT,
    page_no=_INT,
    url=_TEXT,
    fetched_at=_INSTANT,
    body=_TEXT,
)
FEED_INFO = _build_schema(
    fetch_id=_LONG, run_date=_DATE, fetched_at=_INSTANT, body=_TEXT
)
SNAPSHOTS = _build_schema(fetch_id=_LONG, payload=_TEXT, ingestion_date=_DATE)
INGEST_STATE = _build_schema(endpoint=_TEXT, item_id=_LONG, updated_at=_INSTANT)
BRONZE = _build_schema(
    line=_TEXT, endpoint=_TEXT, ingestion_date=_DATE, run_id=_TEXT, batch_id=_LONG
)
BRONZE_BACKLOG = _build_schema(
    batch_id=_LONG, endpoint=_TEXT, ingestion_date=_DATE, line=_TEXT
)
REJECTED_LINES = StructType([*BRONZE_BACKLOG, StructField("reason", _TEXT)])
SILVER = _build_schema(
    id=_LONG,
    title=_TEXT,
    summary=_TEXT,
    news_site=_TEXT,
    url=_TEXT,
    published_at=_TEXT,
    updated_at=_TEXT,
    featured=BooleanType(),
    authors=_TEXT,
    events=_TEXT,
    launches=_TEXT,
    extra_fields=_TEXT,
    published_at_ts=_INSTANT,
    updated_at_ts=_INSTANT,
    published_year=_INT,
    published_month=_INT,
    content_type=_TEXT,
    ingestion_date=_DATE,
)
TRENDS_DAILY = _build_schema(published_date=_DATE, topic=_TEXT, items=_LONG)

STAR = {
    "dim_date": _build_schema(
        date_key=_LONG, date=_DATE, year=_INT, month=_INT, day=_INT
    ),
    "dim_topic": _build_schema(topic_key=_LONG, topic_name=_TEXT),
    "dim_source": _build_schema(source_key=_LONG, news_site=_TEXT, content_type=_TEXT),
    "fact_content": _build_schema(
        content_key=_LONG,
        content_type=_TEXT,
        id_content=_LONG,
        date_key=_LONG,
        source_key=_LONG,
        topic_key=_LONG,
        title=_TEXT,
        summary=_TEXT,
        keyword_list=_TEXT,
        entities=_TEXT,
    ),
    "fact_trends_daily": _build_schema(
        date_key=_LONG, topic_key=_LONG, items_count=_LONG
    ),
}

# Unique keys of each star schema table, with the primary key listed first.
UNIQUE_KEYS = {
    "dim_date": [["date_key"]],
    "dim_topic": [["topic_key"], ["topic_name"]],
    "dim_source": [["source_key"], ["news_site", "content_type"]],
    "fact_content": [["content_key"], ["content_type", "id_content"]],
    "fact_trends_daily": [["date_key", "topic_key"]],
}

# Each fact table's foreign keys and the dimensions they reference, using the same column name.
FOREIGN_KEYS = {
    "fact_content": {
        "date_key": "dim_date",
        "source_key": "dim_source",
        "topic_key": "dim_topic",
    },
    "fact_trends_daily": {"date_key": "dim_date", "topic_key": "dim_topic"},
}

# The only nullable columns in the star schema.
OPTIONAL_COLUMNS = ("title", "summary", "keyword_list", "entities")
