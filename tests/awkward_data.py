"""Generate a small dataset consisting mostly of boundary values and malformed input.

All names, texts and corrupted payloads are synthetic test data.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.helpers import RUN_TIMESTAMP, make_page_json, make_page_filename, utc
from vacantia import rules, schema

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
STRING_TYPE = pa.string()
ABSENT = object()

CATEGORIES = (*rules.SCOPE_CATEGORIES, "trial-2")

# Timestamps near week, month and quarter boundaries and a DST transition, with one quarter skipped.
RUN_TIMESTAMPS = [
    *map(utc, ["2025-09-30 23:59:59", "2026-01-04 23:59:59", "2026-01-05 00:00:00"]),
    *map(utc, ["2026-02-04 00:00:00", "2026-03-06 00:00:01", "2026-03-08 02:30:00"]),
    *map(utc, ["2026-03-31 23:59:59", "2026-04-01 00:00:00"]),
    RUN_TIMESTAMP,
]

TITLES = [
    *(
        None,
        "",
        "Analista de Datos",
        "CONTRACT DUMMY JOB 2",
        "a Job For Testing",
        "Juriste H/F",
    ),
    *(
        "CHARGÉ de paie",
        "charge\u0301",
        "ph/fx",
        "confirméh/f",
        "x_f/h",
        "DPO - GDPR/AI Act",
    ),
    *(
        "Gestio\u0301n de DATOS",
        "gestión  de datos",
        "tai",
        "e\u0301ai",
        "I.A.",
        "IxAx",
        "ai2",
    ),
    *("🚀" * 60, "C++ (ai)", "ai\nact", "(data)"),
]
DESCRIPTIONS = [
    None,
    "",
    "é" * 499,
    "🚀" * 500,
    "x" * 501,
    "y " * 400 + "ai act",
    "AI",
    "a i",
]
COMPANIES = [
    *(
        None,
        "",
        " ",
        "\u00a0",
        "Acme",
        "ACME ",
        "\tacme\u00a0",
        "Ac-me",
        "Acmé",
        "Acme Labs",
    ),
    *("Grupo Acme Labs", "Madrid", " ESPAÑA", "株式", "𝐀", "\uffee", "Zeta"),
    *(f"Firm {number}" for number in range(25)),
]
LOCATIONS = [
    *(None, "", ",", "España", "españa", " España", "España, X", "Madrid", "Madrid, X"),
    *(
        "\u00a0Madrid\t, Y, Z",
        "madrid",
        "Barcelona",
        "Santa Cruz de Tenerife, Canarias",
    ),
    *(" Santa Cruz de Tenerife", "santa cruz de tenerife"),
    *(f"Villa {number}, X" for number in range(15)),
]
SALARIES = [
    None,
    None,
    -5.0,
    0.0,
    12.5,
    40.0,
    11999.5,
    12000.0,
    16576.0,
    17093.0,
    17094.0,
]
SALARIES += [20000.0, 30001.0, 41.0, 60000.0, 150000.0, 150001.0]
FLAGS = ["0", "1", None, "ABSENT"]
AGES = [None, timedelta(days=-2), timedelta(0)]
AGES += [
    timedelta(days=days, seconds=offset) for days in (30, 90, 365) for offset in (0, 1)
]

TERMS = [
    *(("AI", "ai"), ("AI", "ai"), ("ai", "tech"), ("AI Act", "ai_act"), ("I.A.", "ai")),
    *(("gestión de datos", "data"), ("Gestion de Datos", "data"), ("de datos", "data")),
    *(
        ("C++", "tech"),
        ("(data)", "data"),
        ("", "blank"),
        (" ", "blank"),
        ("unheard of", "none"),
    ),
]

RECORD_VALUES = {
    "id": [
        "1",
        "01",
        "2",
        "3",
        "",
        4,
        True,
        1.5,
        None,
        ABSENT,
        [],
        *map(str, range(5, 40)),
    ],
    "title": [*TITLES, 7, 7.5, False, {}, [], ABSENT],
    "description": [*DESCRIPTIONS, " ", ABSENT],
    "company": [
        *({"display_name": name} for name in COMPANIES[:8]),
        "Acme",
        {},
        None,
        ABSENT,
    ],
    "category": [{"tag": "it-jobs", "label": "IT"}, {"tag": 3}, [], ABSENT],
    "location": [
        {"display_name": "Madrid, X", "area": ["España", "X", "Madrid"]},
        *(
            {"area": area}
            for area in ([], ["España", None, "Y"], [1, "X"], "España", [None])
        ),
        *({"area": area} for area in (["a > b", "c"], ["a", "b > c"], [""])),
        None,
    ],
    "latitude": [40.5, 40, "40.5", True, ABSENT],
    "salary_min": [*SALARIES, 30000, "30000", "", ABSENT, ABSENT],
    "salary_max": [*SALARIES, ABSENT],
    "salary_is_predicted": [
        *("0", "1", " 1", "true", ""),
        *(1, 1.0, 0, 0.5, True, None, [1], {}, ABSENT),
    ],
    "contract_time": ["full_time", {}, [], ABSENT, ABSENT],
    "created": [
        *(["2026-03-08T02:30:00Z", "2024-02-29T23:59:59Z"] * 6),
        *("2026-02-30T00:00:00Z", "2026-01-01T24:00:00Z", "2026-01-01 10:00:00"),
        *(
            "2026-01-01T10:00:00Z\n",
            "2026-01-01T10:00:00+00:00",
            "",
            20260101,
            1.5,
            None,
            ABSENT,
        ),
    ],
    "ID": ["other case", *[ABSENT] * 60],
    "odd.key": [None, *[ABSENT] * 60],
}

INVALID_PAYLOADS = [
    *(
        "",
        "  \n",
        "null",
        "<html>down</html>",
        '{"count": 3, "results": [{"id": "cut',
        "{}",
    ),
    *(
        '[{"results": [{"id": "1"}]}]',
        '{"results": [{"id": "1"}]} tail',
        "{'results': [{}]}",
    ),
    *('{"results": [{"id": "1"}]}{"results": []}', '{"results": [{"id": "1"}]}]'),
    *(
        '{"results": {"id": "1"}}',
        '{"results": null, "count": 0}',
        '{"results": [], "count": 9}',
    ),
]


def write_tables(output_dir, empty=False, seed=11):
    """Write all input tables to ``output_dir`` as Parquet, with no rows if ``empty`` is set."""
    draw = random.Random(seed)
    builders = {
        "postings": _postings,
        "raw_pages": _generate_raw_pages,
        "page_responses": _generate_page_responses,
        "catalogue_files": _generate_catalogue_files,
        "kpi_scores": _generate_kpi_scores,
        "company_labels": _generate_company_labels,
        "relevance_terms": _generate_relevance_terms,
        "title_labels": _generate_title_labels,
    }
    for name, build in builders.items():
        table = build(draw)
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )


def _build_table(rows, **columns):
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _postings(draw):
    rows = []
    for _ in range(600):
        run_at = draw.choice(RUN_TIMESTAMPS)
        category = draw.choice(CATEGORIES)
        age = draw.choice(AGES)
        rows.append(
            {
                "id": draw.choice(
                    ["hot", f"0{draw.randrange(9)}", str(draw.randrange(90))]
                ),
                "title": draw.choice(TITLES),
                "description": draw.choice(DESCRIPTIONS),
                "company": draw.choice(COMPANIES),
                "search_category": category,
                "category_tag": draw.choice([category, category, "hr-jobs", None]),
                "category_label": draw.choice(["Jobs", "AI jobs", None]),
                "location_name": draw.choice(LOCATIONS),
                "latitude": draw.choice([None, 0.0, 40.25, 41.5, 28.125]),
                "longitude": draw.choice([None, -3.75]),
                "salary_min": None if category == "trial-2" else draw.choice(SALARIES),
                "salary_max": draw.choice(SALARIES),
                "salary_is_predicted": (
                    draw.choice(FLAGS) if run_at == RUN_TIMESTAMP else "0"
                ),
                "contract_time": draw.choice([None, None, "", "full_time"]),
                "created": None if age is None else run_at - age,
                "source_page": draw.choice(["p1", "p2", "p5", "p9", "p10"]),
                "extracted_at": run_at,
            }
        )
    rows += rows[:20]
    rows += [{**row, "source_page": "p3"} for row in rows[20:40]]
    rows += [
        {**row, "extracted_at": draw.choice(RUN_TIMESTAMPS)} for row in rows[40:200]
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.POSTINGS_SCHEMA))


def _generate_payload(draw):
    def make_record():
        fields = {key: draw.choice(values) for key, values in RECORD_VALUES.items()}
        return {key: value for key, value in fields.items() if value is not ABSENT}

    records = [make_record() for _ in range(draw.randrange(1, 9))]
    records.insert(
        draw.randrange(2),
        draw.choice([make_record(), make_record(), None, "text", 3, [{}], {}]),
    )
    count = draw.choice([1000, 1000, 1000, 100, 101, 50, 99.5, "10", None, ABSENT])
    return (
        make_page_json(*records)
        if count is ABSENT
        else make_page_json(*records, count=count)
    )


def _generate_raw_pages(draw):
    timestamps = [
        "20260308_023000",
        "20260706_152032",
        "20260801_000000",
        "20260817_235959",
    ]
    contents = {
        make_page_filename(page_number, category, timestamp): _generate_payload(draw)
        for timestamp in timestamps
        for category in CATEGORIES
        for page_number in (1, 2, 3, 5, 10)
        if draw.random() < 0.6
    }
    for page_number, payload in enumerate(INVALID_PAYLOADS, start=1):
        contents[make_page_filename(page_number, stamp="20260720_120000")] = payload
    nonstandard_paths = [
        *(
            f"discarded/{make_page_filename()}",
            f"day=1/{make_page_filename()}",
            make_page_filename() + ".tmp",
        ),
        *(
            make_page_filename().replace(".json", " (1)+%41.json"),
            make_page_filename("01"),
            make_page_filename(10**9),
        ),
        *(
            make_page_filename(category="IT-jobs"),
            make_page_filename(category="it_jobs"),
            "x" + make_page_filename(),
        ),
        *(
            make_page_filename(stamp="20260230_000000"),
            make_page_filename(stamp="20260101_240000"),
            "notes.gz",
        ),
    ]
    contents |= {path: _generate_payload(draw) for path in nonstandard_paths}
    rows = [
        (path, payload, draw.choice(RUN_TIMESTAMPS))
        for path, payload in contents.items()
    ]
    return _build_table(
        rows, file_path=STRING_TYPE, payload=STRING_TYPE, landed_at=TIMESTAMP_TYPE
    )


def _generate_page_responses(draw):
    def make_payload():
        return (
            _generate_payload(draw)
            if draw.random() < 0.9
            else draw.choice([None, *INVALID_PAYLOADS])
        )

    rows = [
        (
            run_at,
            category,
            page_number,
            draw.choice([200] * 25 + [500, None]),
            make_payload(),
        )
        for run_at in RUN_TIMESTAMPS
        for category in CATEGORIES
        for page_number in range(1, 7)
        if draw.random() < 0.95
    ]
    rows += rows[::7]
    columns = {
        "page_number": pa.int32(),
        "status_code": pa.int32(),
        "payload": STRING_TYPE,
    }
    return _build_table(rows, run_at=TIMESTAMP_TYPE, category=STRING_TYPE, **columns)


def _generate_catalogue_files(_):
    entries = [
        *(
            {"tag": "it-jobs", "label": "IT"},
            {"tag": "it-jobs", "label": "again"},
            "text",
            None,
        ),
        *(
            {"tag": "hr-jobs", "label": 5},
            {"tag": "hr-jobs", "label": "late"},
            {"label": "no tag"},
        ),
        {"tag": 7, "label": ""},
    ]
    contents = {
        "2026-01-05": make_page_json({"tag": "legal-jobs", "label": "old"}),
        "2026-02-05": make_page_json(*entries),
        "2026-02-30": make_page_json({"tag": "it-jobs", "label": "no such day"}),
        "2026-03-05": make_page_json(*entries)[:-9],
        "2026-04-05": json.dumps({"results": {}}),
        "2026-05-05": "",
    }
    rows = [
        (f"reference/board_categories_{day}.json", text)
        for day, text in contents.items()
    ]
    rows.append(("board_categories_2026-06-05.json", make_page_json(*entries)))
    return _build_table(rows, file_path=STRING_TYPE, payload=STRING_TYPE)


def _generate_kpi_scores(draw):
    scores = [None, -1, 11, 99, *range(11), *range(4, 9)]
    rows = [
        (
            i // 2,
            draw.choice([None, "a", "A", "a ", ""]),
            *draw.choices(scores, k=6),
            5,
            None,
        )
        for i in range(160)
    ]
    rows.append((999, "silent", *[None] * 8))
    columns = dict.fromkeys(schema.SCORE_COLUMNS, pa.int32())
    return _build_table(rows, response_id=pa.int64(), segment=STRING_TYPE, **columns)


def _generate_company_labels(_):
    rows = [
        (" ACME", True),
        ("acme", False),
        ("Zeta", None),
        ("Firm 1", False),
        ("Unknown", True),
    ]
    return _build_table(rows, company=STRING_TYPE, is_intermediary=pa.bool_())


def _generate_relevance_terms(_):
    return _build_table(TERMS, term=STRING_TYPE, concept=STRING_TYPE, lang=STRING_TYPE)


def _generate_title_labels(_):
    rows = [
        ("Recruiter", "recruiter"),
        ("RECRUITER ", "other"),
        ("", "other"),
        ("Abogada", None),
    ]
    return _build_table(
        [*rows, ("Analista de datos", "data analyst")],
        title=STRING_TYPE,
        role=STRING_TYPE,
    )
