"""Helpers shared by the text operators: words of a text and tables staged on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from alphaloom.session import work_dir, write_table

#: Lower-cases A-Z and leaves every other byte of a UTF-8 text alone.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def ascii_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; a null text has none."""
    return (text or b"").translate(LOWER_ASCII).split()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    return write_table(df, f"{work_dir(df.sparkSession, name)}/rows")
