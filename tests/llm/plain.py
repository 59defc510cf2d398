"""Simple reference implementations of logic shared by the corpus operators."""

import hashlib
import re
from pathlib import Path

import duckdb
import pyarrow as pa


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def run_sql(sql: str, corpus_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB against the documents table in ``corpus_dir``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(sql))
