"""Small helpers for building inputs and comparing results in tests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession


def chunks_of(spark: SparkSession, text: str, cuts: list[int] | None = None, name: str = "f.xml") -> DataFrame:
    """A chunk table ``(dump_file, byte_offset, xml)`` cutting ``text`` at character positions ``cuts``."""
    cuts = sorted(set([0, *(cuts or []), len(text)]))
    rows = []
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        rows.append((name, len(text[:a].encode("utf-8")), text[a:b]))
    return spark.createDataFrame(rows, "dump_file string, byte_offset bigint, xml string")


def adjacency_of(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(x,) for x in lines], "line string")


def rows_by(df: DataFrame, *key: str) -> dict:
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


def close(a: float, b: float, tol: float = 1e-11) -> bool:
    return math.isclose(a, b, rel_tol=0.0, abs_tol=tol)
