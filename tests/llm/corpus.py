"""Small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ["an", "er", "in", "ou", "th", "ly", "é", "ß", "ñ", "st", "ble", "tion"]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords\n",
    "no-break\u00a0space, nul\x00, line\u2028separator, İstanbul ÉCOLE 🍺🍺 日本語 𐍈 ▁marker <s> <0x41>",
    "x" * 5000,
    "x" * 4999 + "y " + "z" * 40,
    "la " * 300,
    generate_text(1, 30_000),
]


def documents(*rows: tuple[int | None, str | None, str | None]) -> list[tuple]:
    """Build rows matching ``SCHEMA`` from ``(doc_id, text, source)`` tuples."""
    return [
        (doc_id, text, source and "en", source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]


EDGE_CASE_DOCS = documents(
    *((doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_text(2, 80), "a")] * 3,
    (20, generate_text(3, 70), "b"),
    (21, generate_text(4, 30) + "\n" + generate_text(3, 70), None),
    (21, generate_text(5, 100), None),
    *[(22, generate_text(2, 80), "c")] * 2,
    (None, generate_text(2, 80), "c"),
    (None, generate_text(6, 60), "a"),
    (None, None, None),
    (-(2**63), generate_text(7, 60), "a"),
    (2**63 - 1, generate_text(7, 60) + " " + generate_text(6, 60), "é"),
)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).fetchall()
