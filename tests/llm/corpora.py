"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = [
    "row",
    "block",
    "slice",
    "host",
    "content",
    "shard",
    "size",
    "position",
    "key",
    "count",
    "first",
    "given",
    "frequent",
    "found",
    "n_bytes",
    "kept",
    "n_words",
    "n_removed",
    "score",
    "component_id",
    "_salt",
    "_range",
]

_SYLLABLES = [
    start + end
    for start in "bdfghklmnprstvz"
    for end in ("a", "e", "i", "o", "u", "an", "er", "ol")
]


def generate_text(seed: object, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate seeded random text that is unlikely to share word n-grams with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, positions: range | list[int], tag: object = "") -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{tag}x{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, documents: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang[, source]]) tuples and add conflicting columns."""
    column_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, document)) for document in documents],
        pa.schema(column_types),
    )
    docs_df = (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumn("n_chars", length("text").cast("long"))
    )
    return docs_df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def sort_by_id(documents: list[tuple]) -> list[tuple]:
    """Return the documents with a non-null ID, sorted by ID and then by text."""
    documents_with_id = (document for document in documents if document[0] is not None)
    return sorted(
        documents_with_id,
        key=lambda document: (
            document[0],
            document[1] is not None,
            (document[1] or "").encode(),
        ),
    )


_ARTICLE = generate_text("article", 120)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Three short words",
    "no break em\u0085next line\x1cseparator and\x00nul",
    "İstanbul ΟΔΟΣ Straße ǅ J̌ Å é. 日本語のテキスト。 😀👍🏽",
    "It's they'LL don't 3.14, a.b,c.. <|endoftext|> x<|startoftext|>y",
    "<|ENDOFTEXT|> #*$%&|<> 12345 !!!",
    "same line\nsame line\n\n\nSame  Line\r\nsame line\n",
    "again " * 60,
    "x" * 70_000 + " tail",
    "x" * 70_000 + "y tail",
    _ARTICLE,
    _ARTICLE,
    _ARTICLE.replace(" ", "\n\t"),
    _ARTICLE.upper(),
    replace_words(_ARTICLE, [60]),
    f"{generate_text('long', 100_000)} {_ARTICLE}",
]
EDGE_CASE_DOCUMENTS = [
    *(
        (10 * n - 30, text, ("en", "fr", None)[n % 3], ("a", None)[n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (None, generate_text("nameless", 40), "en", "a"),
    (None, None, None, None),
    *[(501, generate_text("repeated row", 40), "en", "a")] * 2,
    (502, generate_text("one text", 40), "en", "a"),
    (502, generate_text("another text", 40), "fr", "b"),
    (-(2**63), generate_text("first", 30), "en", "a"),
    (2**63 - 1, generate_text("first", 30), "en", "a"),
]
