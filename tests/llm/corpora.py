"""Helpers for building small test corpora. All clean, toxic and corrupted text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": ["ka", "lo", "mi", "ne", "tu", "ra", "si", "vo", "den", "pal"],
    "south": ["zä", "qué", "bri", "wo", "schu", "gy", "fa", "öx", "ju", "ch"],
    "east": ["да", "ни", "ко", "ру", "ме", "жи", "ол", "ят", "ве", "су"],
}
TOXIC_WORDS = ["grobnik", "snarfle", "wumpus", "blighter"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "a",
    "12 345 ½ ①",
    "It's  they'LL   we've 'tis ''s .'d  \n  x \n",
    "<|endoftext|>",
    "a<|endoftext|>b  <|endoftext|> .<|endoftext|><|endoftext|>'s <|endoftext| <|startoftext|> <|ENDOFTEXT|>",
    "no\u00a0break \u2003em\u0085next\u2028line \x1c\x1f\u200b\ufeff \x00 nul",
    "e\u0301 É J\u030c İstanbul ΟΔΥΣΣΕΥΣ ẞ ǅ Àÿ×÷ \u0301x",
    "漢字かな 😀👩‍👩‍👧 \U0001e4d0\U0001e4f1a \U00031350's \U00016ac0 \U0010ffff",
    "#*$%&|<> same\nsame\nsame\n \n \nsame \r\nsame",
    "one two three one two three one two three four",
    "x" * 3000 + " " * 3000 + "!" * 3000,
]

Rows = list[tuple[int | None, str | None]]


def prose(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice([word] * 8 + [f"{word}.", word.title()]) for word in words
    )


def insulting(seed: int, n_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    words = prose(seed, n_words, language).split()
    for _ in range(3 + n_words // 50):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    return prose(seed, n_words).replace(
        " ", random.Random(seed).choice(["### ", " | ", "$$$ "])
    )


def make_edge_case_rows() -> Rows:
    """Build rows covering edge-case texts, a very long text, null, negative and duplicate IDs, and duplicate rows."""
    duplicate_row = (500, prose(1, 70))
    edge_case_id_rows = [
        (None, prose(2, 60)),
        (None, None),
        (-(2**63), prose(3, 5)),
        (500, prose(4, 55)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (2**63 - 1, prose(0, 60_000)),
        duplicate_row,
        duplicate_row,
        *edge_case_id_rows,
    ]


def documents(spark: SparkSession, rows: Rows, *extra_column_names: str) -> DataFrame:
    """Build a multi-partition corpus DataFrame, with optional extra columns for testing name collisions."""
    extra_columns = {name: lit("extra") for name in extra_column_names}
    return (
        spark.createDataFrame(_table(rows, doc_id=pa.int64(), text=pa.string()))
        .withColumns(extra_columns)
        .repartition(3)
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, regardless of value types."""
    return sorted(map(tuple, rows), key=repr)


def generate_labelled_corpus(
    n_documents: int = 600,
) -> tuple[Rows, list[tuple[int, int, int]]]:
    """Generate documents (10% toxic, 10% low quality) and their quality and toxicity labels."""
    generators = [
        {0: insulting, 1: junk}.get(doc_id % 10, prose) for doc_id in range(n_documents)
    ]
    rows = [
        (doc_id, generator(1000 + doc_id, 60 + doc_id % 90))
        for doc_id, generator in enumerate(generators)
    ]
    return rows, [
        (doc_id, int(generator is not junk), int(generator is insulting))
        for doc_id, generator in enumerate(generators)
    ]


def write_corpus(
    folder: Path, rows: Rows = (), labels: list[tuple] = (), benchmark: Rows = ()
) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    id_type, text_type = pa.int64(), pa.string()
    tables = {
        "documents": _table(
            [(*row, "north") for row in rows],
            doc_id=id_type,
            text=text_type,
            lang=text_type,
        ),
        "labels": _table(labels, doc_id=id_type, quality=pa.int32(), toxic=pa.int32()),
        "benchmark": _table(benchmark, item_id=id_type, text=text_type),
        "pages": _table([], page_id=id_type, url=text_type),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
