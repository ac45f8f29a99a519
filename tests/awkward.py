"""A small synthetic dataset in which nearly every row is an edge case.

All data, including the corrupt text, is made up. Values are sampled from short lists so that
ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedlake import schemas
from tests.support import make_arrow_table

WORDS = (
    "Rocket rocket ROCKET lift-off NASA NASA's Telesat tripod flaw law Moon the The and US Io "
    "X_AB VRX2 Café Straße İPO marKet 2024 007 <b>Mars</b> 𝒜Star 🚀Star Café 軌道 "
    'james webb "quoted" back\\slash [draft] {brace} Ada Bob'
).split() + ["James Webb", "james  webb", "a\tb", "line\nbreak", "\x0b", " "]
SITES = [
    "Orbit",
    "Orbit",
    "Orbit",
    "ORBIT",
    "Orbit ",
    "Sky",
    "Émile",
    "ｚ",
    "𝒜",
    "",
    " ",
    None,
]
PUBLISHED_TIMESTAMPS = [
    "2024-01-31T23:30:00-02:00",
    "2024-02-01T01:30:00Z",
    "2024-02-01",
    "2024-02-02T00:00:00",
    "2024-02-03T10:00:00.5+05:30",
    "2024-02-08T23:59:59.999999Z",
    "2024-02-29T12:00:00Z",
    "2024-04-15T12:00:00Z",
    "2024-04-20T12:00:00Z",
    "2023-12-31T23:59:59Z",
    "1969-12-31T23:59:59.25Z",
    "1900-01-01",
    "2999-12-31",
]
UPDATED_TIMESTAMPS = [
    "2024-02-01T10:00:00Z",
    "2024-02-01T12:00:00+02:00",
    "2024-02-01T10:00:00.000001Z",
    "2024-02-02",
    "2024-03-01T00:00:00",
    "2024-03-05T08:00:00-08:00",
    "1969-01-01T00:00:00Z",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-02-30",
    "2024-02-01T24:00:00Z",
    "10:00",
    "now",
    "31/01/2024",
]
IDS = [*range(1, 25), 1, 1, 1, 0, -5, 2**63 - 1, -(2**63)]
RAW_IDS = [
    *IDS,
    *range(25, 32),
    "3",
    "-5",
    None,
    "",
    "x",
    "1e3",
    1.5,
    2**63,
    True,
    [1],
    {"a": 1},
]
AUTHOR_NAMES = [
    "Ada",
    "Ada ",
    " Ada",
    "ada",
    "Zoë",
    "Bob",
    "{Bob}",
    "\tBob",
    "",
    " ",
    None,
]
LINKS = [*"abcdefghijklmnopqrstuvw", "a", "a", "A", "a ", "x:y", "", None]
MALFORMED_JSON = [
    '{"id": 1',
    '{"id": 1} tail',
    '{"id": 1}{"id": 2}',
    "{'id': 1}",
    "<html>",
    "",
    " ",
]
NON_OBJECT_JSON = ["null", "12", '"text"', '[{"id": 1}]']
BODIES_WITHOUT_RESULTS = [
    '{"results": null}',
    '{"results": "[]"}',
    '{"results": {"id": 1}}',
    '{"a": 1}',
]
NON_OBJECT_ENTRIES = [None, 7, "7", '{"id": 1}', "", [{"id": 1}], True]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> str:
    """Write all twelve tables as Parquet and return the output directory."""
    for name, arrow_table in _TableGenerator(seed).all().items():
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def all(self) -> dict[str, pa.Table]:
        star_rows = self.star()
        return {
            "feed_pages": make_arrow_table(
                schemas.PAGES, map(self.page, range(3, 270, 3))
            ),
            "feed_info": make_arrow_table(
                schemas.FEED_INFO, map(self.document, range(30))
            ),
            "ingest_state": make_arrow_table(schemas.INGEST_STATE, self.state()),
            "bronze_lines": make_arrow_table(
                schemas.BRONZE_BACKLOG, self.with_copies(self.line, 120)
            ),
            **{
                f"silver_{endpoint}": self.silver(endpoint)
                for endpoint in schemas.ENDPOINTS
            },
            **{
                name: make_arrow_table(schema, star_rows[name])
                for name, schema in schemas.STAR.items()
            },
        }

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, values: list, max_count: int) -> list | None:
        count = self.random.randint(0, max_count)
        return None if self.sometimes(0.15) else self.random.choices(values, k=count)

    def with_copies(self, make_row, count: int) -> list:
        rows = [make_row() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 5)

    def text(self) -> str | None:
        words = self.some(WORDS, self.pick([3, 3, 40]))
        return None if words is None else " ".join(words)

    def time(self, valid_timestamps: list[str]) -> str | None:
        return self.pick(
            INVALID_TIMESTAMPS if self.sometimes(0.2) else valid_timestamps
        )

    def fields(self) -> dict:
        return {
            "title": self.text(),
            "summary": self.text(),
            "news_site": self.pick(SITES),
            "url": self.pick(["https://orbit.example/1", None]),
            "published_at": self.time(PUBLISHED_TIMESTAMPS),
            "updated_at": self.time(UPDATED_TIMESTAMPS),
        }

    def raw_item(self) -> dict:
        author_variants = [
            self.some(AUTHOR_NAMES, 2),
            [{"name": "Zoë", "age": None}],
            "Staff",
            "[staff]",
            3,
            {},
        ]
        item = {
            "id": self.pick(RAW_IDS),
            **self.fields(),
            "authors": self.pick(author_variants),
        }
        unexpected_values = [5, True, {"a": [1, None]}, [], [None], [[1]], "5", 2.5]
        item[self.pick(["title", "updated_at", "ID", "a.b", "new field"])] = self.pick(
            unexpected_values
        )
        return {name: value for name, value in item.items() if not self.sometimes(0.05)}

    def dump(self, value: object, indent: int | None = None) -> str:
        return json.dumps(value, ensure_ascii=self.sometimes(0.5), indent=indent)

    def page(self, page_id: int) -> dict:
        run_index = self.random.randrange(4)
        page_no = self.random.randint(1, 5)
        results = [
            self.pick(NON_OBJECT_ENTRIES) if self.sometimes(0.05) else self.raw_item()
            for _ in range(self.random.randint(0, 8))
        ]
        next_url = self.pick(
            [*[f"page/{page_no + 1}"] * 6, "page/1", "page/3", "PAGE/2", "", None]
        )
        body = self.dump({"next": next_url, "results": results}, self.pick([None, 2]))
        invalid_bodies = [
            None,
            body[:-2],
            body + "]",
            *MALFORMED_JSON,
            *NON_OBJECT_JSON,
            *BODIES_WITHOUT_RESULTS,
        ]
        offset_minutes = self.pick(range(0, 40, 5))
        return {
            "page_id": page_id,
            "run_id": ["007", "run/b=1 %41", "run-c", "run-d"][run_index],
            "run_date": date(2024, 5, [30, 30, 31, 29][run_index]),
            "endpoint": self.pick(schemas.ENDPOINTS[: 1 + run_index]),
            "page_no": page_no,
            "url": f"page/{page_no}",
            "fetched_at": datetime(2024, 5, 30, 23, 40)
            + timedelta(minutes=offset_minutes),
            "body": self.pick(invalid_bodies) if self.sometimes(0.2) else body,
        }

    def document(self, fetch_id: int) -> tuple:
        valid_body = self.dump({"news_sites": self.some(SITES, 8)}, indent=2)
        invalid_bodies = [
            None,
            valid_body[:-1],
            '{"news_sites": "Orbit"}',
            *MALFORMED_JSON,
            *NON_OBJECT_JSON,
        ]
        run_date = date(2023, 12, 31) + timedelta(days=7 * self.random.randrange(9))
        body = self.pick(invalid_bodies) if self.sometimes(0.3) else valid_body
        return fetch_id, run_date, datetime(2024, 6, 1), body

    def state(self) -> list[tuple]:
        timestamps = [
            None,
            datetime(2024, 2, 1, 10),
            datetime(2024, 3, 1),
            datetime(2030, 1, 1),
        ]
        keys = [
            (endpoint, item_id)
            for endpoint in schemas.ENDPOINTS
            for item_id in [*range(1, 15), 99]
        ]
        return [(*key, self.pick(timestamps)) for key in keys]

    def line(self) -> tuple:
        batch_id = self.random.randrange(5)
        is_invalid = self.sometimes(0.15)
        text = (
            self.pick(MALFORMED_JSON + NON_OBJECT_JSON)
            if is_invalid
            else self.dump(self.raw_item())
        )
        ingestion_date = [date(2024, 2, 29), date(2024, 5, 1), date(2024, 5, 30)][
            batch_id // 2
        ]
        return (
            batch_id,
            self.pick(schemas.ENDPOINTS[: 1 + batch_id]),
            ingestion_date,
            text,
        )

    def silver(self, endpoint: str) -> pa.Table:
        string_type = pa.string()
        nested_fields = {
            "authors": "name",
            "launches": "launch_id",
            "events": "event_id",
        }
        columns = {"id": pa.int64(), **dict.fromkeys(self.fields(), string_type)}
        if endpoint == "articles":
            columns["featured"] = pa.bool_()
            columns |= {
                name: pa.list_(pa.struct([(f, string_type)]))
                for name, f in nested_fields.items()
            }
        if endpoint == "blogs":
            columns |= dict.fromkeys(sorted(nested_fields), pa.list_(string_type))

        def make_row() -> dict:
            arrays = {
                name: self.some(AUTHOR_NAMES if name == "authors" else LINKS, 2)
                for name in nested_fields
            }
            if endpoint == "articles":
                arrays = {
                    n: values and [{nested_fields[n]: v} for v in values]
                    for n, values in arrays.items()
                }
            ingestion_date = date(2023, 12, 30) + timedelta(
                days=self.pick([0, 2, 32, 33, 61, 62])
            )
            featured = self.pick([True, False, None])
            key_fields = {"id": self.pick(IDS), "ingestion_date": ingestion_date}
            return {**key_fields, **self.fields(), **arrays, "featured": featured}

        schema = pa.schema({**columns, "ingestion_date": pa.date32()})
        return pa.Table.from_pylist(self.with_copies(make_row, 80), schema)

    def star(self) -> dict[str, list]:
        dates = [
            date(2024, 2, 1),
            date(2024, 2, 2),
            date(2020, 5, 5),
            date(1969, 12, 31),
        ]
        date_keys = [int(f"{day:%Y%m%d}") for day in dates]
        sources = [
            (site, endpoint)
            for site in ("Orbit", "Orbit ", "")
            for endpoint in schemas.ENDPOINTS
        ]
        # The orphaned foreign keys are the ones that would otherwise go to new dimension rows.
        fact_date_keys = [*date_keys, 20240229]
        fact_topic_keys = [1, 2, 5, 6, *range(7, 40)]
        natural_keys = product(schemas.ENDPOINTS, [*range(1, 9), *range(90, 110)])
        return {
            "dim_date": [
                (key, d, d.year, d.month, d.day) for key, d in zip(date_keys, dates)
            ],
            "dim_topic": [(1, "other"), (2, "launch"), (5, " launch"), (6, "Science")],
            "dim_source": [
                (2 * index, *source) for index, source in enumerate(sources, 1)
            ],
            "fact_content": [
                {
                    "content_key": 3 * index,
                    "content_type": content_type,
                    "id_content": item_id,
                    "date_key": self.pick(fact_date_keys),
                    "source_key": self.pick([*range(2, 20, 2)] * 6 + [*range(19, 50)]),
                    "topic_key": self.pick(fact_topic_keys[:4] * 16 + fact_topic_keys),
                    "title": self.text(),
                    "keyword_list": self.pick([None, "['old' 'list']"]),
                }
                for index, (content_type, item_id) in enumerate(natural_keys, 1)
            ],
            "fact_trends_daily": [
                (*group_key, self.random.randrange(4))
                for group_key in product(fact_date_keys, fact_topic_keys)
            ],
        }
