"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import itertools
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from findling.sources.tables import SCHEMAS, get_table_path

MONDAY = datetime(2025, 4, 7, tzinfo=UTC)

TEXTS = [
    "Ethics in AI",
    "ETHICS in ai",
    "what is AI",
    None,
    "",
    " ",
    "nan",
    "Null",
    "N/A ",
    "0042",
    "?! - …",
    'Commas, and "quotes"',
    "It's fine",
    "both ' and \"",
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "lone\rreturn",
    "windows\r\nbreak\r\n",
    "\ttabbed and padded  ",
    "#not a comment",
    "null\0byte",
    "\ufeffmarked",
    "snake_case x² ½ e\u0301",
    "İstanbul ΟΔΟΣ Straße",
    "森の本 Привет 🧑\u200d🔬 tag\U000e0067 nb\xa0sp",
    "Café 😀 a title that runs well past the fifty character cut",
    "filler " * 3000 + "ethics",
]

CSV_FILES = [
    b'id,title,subtitle,extra\n1,Ethics in AI,A primer,x\n2,,NA,y\n\n3,"a, ""b""","two\nlines",z\n \t\n4,short\n',
    b'\xef\xbb\xbf"title",subtitle\r\n"kept\r\nbreak",b\r\nlast,no line end',
    b'subtitle,title\rlone,returns\r"in\rside",quotes\r',
    b'\n  \ntitle,subtitle,title,\nfirst,sub,second,\n"  "\n""\n,\n',
    b'title,subtitle\n5" nail,back\\slash\\\n"quoted" tail, "not quoted"\n"NULL",Null\n',
    b"title,subtitle,id,likes,published_on\n"
    b"0042,1e3,+7,1.2K,2024-02-29\n007,.5,-0,9223372036854775808,2023-02-29\n1,5., 8,-9223372036854775808,2024-1-5\n",
    "title,subtitle,likes,publication\nwhat is ethics,in\x0bAI\x85,٣,森\n".encode(),
    b"title,subtitle\n",
    b"",
    b"\xef\xbb\xbf",
    b"<html>\n<body>Gone</body>\n</html>\n",
    b"title,Subtitle\na,b\n",
    b"title,subtitle\ncaf\xe9,latin\n",
    b'title,subtitle\nfine,row\n"never closed,b\n',
    b'title,subtitle\na,"ends in a doubled quote""',
    b"title,subtitle\na,b,\n",
    b'title\n"open and \xff',
]

METADATA_CELLS = [
    None,
    "",
    "bare text",
    "{}",
    "{'title': 'cut o",
    "{'title': nan}",
    "{'title': None}",
    "{'title': 42}",
    "{'title': b'bytes'}",
    "{'Title': 'wrong key'}",
    "{'title': str(1 + 1)}",
    "{'title': 'a' + 'b'}",
    "{'title': 'side ' 'by side'}",
    "{'title': 'raw\nbreak'}",
    "{'title': 'unknown \\d escape'}",
    "{'title': 'first', 'title': 'second'}",
    "{'title': 'x'}\n",
    "{[1]: 2}",
    "['title']",
    '{"draft": True, "title": "nb\\xa0sp \\u200a \\U000e0067"}',
    *(repr({"title": text}) for text in TEXTS if text is not None),
]


def write_rows(
    data_dir: Path | str, table_name: str, rows: list[dict], file_name: str = "part-0"
) -> None:
    """Add one Parquet file to an input table."""
    table_dir = Path(get_table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{file_name}.parquet"
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as two Parquet files in random row order. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        rows = random.Random(0).sample(
            tables.get(table_name, []), len(tables.get(table_name, []))
        )
        for part in range(2):
            write_rows(data_dir, table_name, rows[part::2], f"part-{part}")
    return str(data_dir)


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table, with nulls, duplicates, ties, malformed values and one hot key each."""
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)

    def random_vector() -> list[float]:
        return np.round(
            np_rng.normal(size=384) / 20 + 0.04 * rng.choice([-1, 1]), 4
        ).tolist()

    hot_vector = random_vector()
    invalid_vectors = [
        None,
        [],
        hot_vector[1:],
        [*hot_vector, 0.0],
        *([bad, *hot_vector[1:]] for bad in (None, np.nan, np.inf, -np.inf)),
    ]

    def make_vector(i: int) -> list[float] | None:
        edge_cases = [
            *invalid_vectors,
            [0.0] * 384,
            [-0.0] * 384,
            [3 * element for element in hot_vector],
        ]
        return (
            edge_cases[i]
            if i < len(edge_cases)
            else hot_vector if i % 3 == 0 else random_vector()
        )

    def random_text() -> str | None:
        return TEXTS[0] if rng.random() < 0.3 else rng.choice(TEXTS)

    def random_publication() -> str | None:
        return rng.choice(["Big", "Big", "Big", "big", "", "森", None])

    def random_timestamp() -> datetime:
        return MONDAY + timedelta(
            weeks=rng.choice([0, 1, 3]), microseconds=rng.choice([-1, 0, 3_600_000_000])
        )

    def make_record(i: int, record_id: str | None) -> dict:
        metadata = (
            None
            if i % 11 == 0
            else {
                "title": rng.choice([None, f"{random_text()} nan", "Ethics in AI nan"])
            }
        )
        return {
            "id": record_id,
            "embedding": make_vector(i),
            "metadata": metadata,
            "publication": random_publication(),
        }

    def make_articles(n_rows: int, first_source_id: int) -> list[dict]:
        return [
            {
                "row_key": 3 * i - 20,
                "source_id": rng.choice(
                    [None, 7, first_source_id + i, first_source_id + i]
                ),
                "title": title,
                "subtitle": rng.choice([None, random_text()]),
                "publication": random_publication(),
                "likes": rng.choice([None, i]),
                "published_on": rng.choice([None, date(2024, 2, 29)]),
            }
            for i, title in zip(
                range(n_rows), itertools.chain(TEXTS, iter(random_text, ()))
            )
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rows[::5]

    def random_search_options() -> dict:
        return {
            "top_k": rng.choice([None, -1, 0, 1, 5, 7, 2**31 - 1]),
            "include_metadata": rng.choice([None, True, False]),
        }

    fetches = [
        (f"https://files.test/{i}/_a%20b?.csv", 200, body)
        for i, body in enumerate(CSV_FILES)
    ]
    fetches += [
        *(
            ("https://files.test/shrinks", 200, body)
            for body in (CSV_FILES[0], CSV_FILES[1])
        ),
        *(("https://files.test/spoils", 200, body) for body in (CSV_FILES[0], b"")),
        *(
            ("https://files.test/Stale", status, CSV_FILES[2])
            for status in (200, 206, None)
        ),
        *(
            ("https://files.test/é", status, body)
            for status, body in ((404, b"Gone"), (200, None))
        ),
    ]
    return {
        "source_fetches": [
            {
                "fetch_id": i,
                "url": url,
                "fetched_at": random_timestamp(),
                "http_status": status,
                "body": body,
            }
            for i, (url, status, body) in enumerate(fetches)
        ],
        "articles": make_articles(105, 10),
        "prior_articles": make_articles(110, 0),
        "staged_articles": add_duplicates(
            [
                {
                    "line_key": i,
                    "id": rng.choice([None, "hot", "hot", str(i), str(i), "01", "1"]),
                    "metadata": cell,
                    "staged_at": random_timestamp(),
                    "received_at": random_timestamp(),
                }
                for i, cell in enumerate(
                    rng.sample(METADATA_CELLS, len(METADATA_CELLS))
                )
            ]
        ),
        "vector_records": [make_record(i, str(i)) for i in range(70)],
        "vector_upserts": add_duplicates(
            [
                {
                    **make_record(
                        i, rng.choice([None, "12", "12", "012", str(i), str(i + 50)])
                    ),
                    "seq": (i * 7) % 45,
                    "batch_id": i // 10,
                    "sent_at": rng.choice(
                        [None, random_timestamp(), random_timestamp()]
                    ),
                    "received_at": random_timestamp(),
                }
                for i in range(45)
            ]
        ),
        "search_requests": add_duplicates(
            [
                {
                    "request_id": i,
                    "query_text": random_text(),
                    "received_at": random_timestamp(),
                    **random_search_options(),
                }
                for i in range(40)
            ]
        ),
        "relevance_labels": [
            {
                "label_id": i,
                "query_id": rng.choice([15, rng.randrange(24)]),
                "id": str(rng.randrange(75)),
                "grade": rng.choice([None, -1, 0, 1, 2, 3, 4]),
                "rated_at": random_timestamp(),
            }
            for i in range(300)
        ],
        "vector_queries": [
            {"query_id": i, "embedding": make_vector(i), **random_search_options()}
            | {"publication": rng.choice([random_publication(), None, "Unknown"])}
            for i in range(22)
        ],
        "saved_questions": [
            {"question_id": i, "query_text": query_text}
            for i, query_text in enumerate(TEXTS)
        ],
        "model_tokens": [
            {"token": token, "embedding": make_vector(i)}
            for i, token in enumerate(
                "what and two fine a it s nan in ethics ai is filler οδος 森の本".split(),
                1,
            )
        ],
        "documents": [
            {"doc_id": -i, "text": body and f"{body}\n{random_text() or ''}\nrest"}
            for i, body in enumerate(TEXTS)
        ],
        "vector_deletes": add_duplicates(
            [
                {
                    "seq": n,
                    "id": [None, "12", "12 ", str(n * 13 % 45), str(n + 25)][n % 5],
                    "received_at": MONDAY,
                }
                for n in range(45)
            ]
        ),
        "embeddings": [
            {
                "vec_id": i,
                "embedding": make_vector(i) and make_vector(i)[:64],
                "label": rng.choice([None, 3]),
            }
            for i in range(14)
        ],
    }
