"""File-path expressions: names, stems and extensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def file_stem(path: Column) -> Column:
    """File name without directory and without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def extension(path: Column) -> Column:
    """Lower-cased text after the last '.' of the path; null when there is none."""
    return F.when(F.instr(path, ".") > 0, F.lower(F.substring_index(path, ".", -1)))


def is_audio_path(path: Column) -> Column:
    """True for names ending in lower-case '.wav' or '.flac' (the corpus scan rule)."""
    return path.endswith(".wav") | path.endswith(".flac")


def resolve_against(path: Column, base_dir: str) -> Column:
    """Absolute paths stay as they are; relative ones are joined to ``base_dir``."""
    base = base_dir.rstrip("/")
    return F.when(path.startswith("/"), path).otherwise(F.concat(F.lit(base + "/"), path))
