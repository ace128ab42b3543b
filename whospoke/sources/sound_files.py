"""Sound files: one WAV file per row, written and read on any storage that pyarrow and Spark share.

Files are 16-bit PCM.  Reading also tells why a file can't be used, so that one broken
file doesn't end a job.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whospoke.session import storage
from whospoke.sources.named_files import write_files

# Functions travel to the executors with their code, so nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PCM, _EXTENSIBLE = 1, 0xFFFE  # formats in a WAV header


def wav_bytes(samples: np.ndarray, sample_rate: int, channels: int) -> bytes:
    """A 16-bit PCM WAV file of interleaved samples."""
    data = samples.astype("<i2").tobytes()
    form = struct.pack("<HHIIHH", _PCM, channels, sample_rate, sample_rate * channels * 2, channels * 2, 16)
    return b"RIFF" + struct.pack("<I", 36 + len(data)) + b"WAVEfmt " + struct.pack("<I", 16) + form + b"data" + struct.pack("<I", len(data)) + data


def parse_wav(content: bytes) -> tuple[int, int, np.ndarray]:
    """Sample rate, channels and interleaved samples; a ValueError says why there are none.

    Chunks of other kinds are passed over.  A file that ends early keeps its whole frames.
    """
    if content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise ValueError("no WAV file")
    at, form = 12, None
    while at + 8 <= len(content):
        name, size = content[at:at + 4], int.from_bytes(content[at + 4:at + 8], "little")
        body = content[at + 8:at + 8 + size]
        if name == b"fmt " and len(body) >= 16:
            form = struct.unpack("<HHIIHH", body[:16])
        elif name == b"data":
            if form is None:
                raise ValueError("sound before its format")
            kind, channels, rate, _, _, bits = form
            if kind not in (_PCM, _EXTENSIBLE) or bits != 16:
                raise ValueError(f"not 16-bit PCM: format {kind}, {bits} bits")
            if not rate or not channels:
                raise ValueError("no sample rate or channels")
            return rate, channels, np.frombuffer(body[:len(body) // (2 * channels) * 2 * channels], "<i2")
        at += 8 + size + size % 2
    raise ValueError("no sound in the file")


def write_sound(sound: DataFrame, root: str, overwrite: bool = False) -> None:
    """Write rows of path, sample_rate, channels and samples as WAV files below ``root``, by :func:`write_files`."""
    def content(batch: pa.RecordBatch) -> Iterator[bytes]:
        for rate, channels, samples in zip(*(batch[x] for x in ("sample_rate", "channels", "samples")), strict=True):
            yield wav_bytes(samples.values.to_numpy(), rate.as_py(), channels.as_py())

    write_files(sound.select("path", "sample_rate", "channels", "samples"), root, content, overwrite)


def read_sound(spark: SparkSession, root: str) -> DataFrame:
    """(path, sample_rate, channels, samples, reason) of the WAV files below ``root``.

    Paths are relative to it.  A file that can't be used has a reason and no sound.
    """
    schema = "path string, sample_rate int, channels int, samples array<int>, reason string"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist(), strict=True):
                try:
                    row = [*parse_wav(content), None]
                except ValueError as error:
                    row = [None, None, None, str(error)]
                types = (pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([path]), *(pa.array([x], t) for x, t in zip(row, types, strict=True))],
                                                 names=["path", "sample_rate", "channels", "samples", "reason"])

    _, where = storage(root)
    depth = len(where.toUri().getPath().rstrip("/")) + 2
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.wav").load(root)
    relative = F.substr(F.regexp_replace("path", "^[a-z0-9]+:(//[^/]*)?", ""), F.lit(depth))
    return files.select(relative.alias("path"), "content").mapInArrow(parse, schema)
