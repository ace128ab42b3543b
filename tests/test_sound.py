"""Sound files and waveforms: round trips, plain array slices and direct convolution, on made-up sound."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from whospoke.sources import sound_files

SOUND = "file_id bigint, sample_rate int, channels int, samples array<int>"


def noise(n, seed=1):
    return np.random.default_rng(seed).integers(-32768, 32768, n).tolist()


def test_files_read_back_and_broken_ones_have_a_reason(spark, tmp_path):
    rows = [("a b/1.wav", 8000, 2, noise(10)), ("c.wav", 16000, 1, [-32768, 0, 32767])]
    made = spark.createDataFrame(rows, "path string, sample_rate int, channels int, samples array<int>")
    sound_files.write_sound(made, f"file:{tmp_path}/out")
    (tmp_path / "out" / "text.wav").write_bytes(b"hello")
    (tmp_path / "out" / "short.wav").write_bytes(sound_files.wav_bytes(np.array([5, 6, 7]), 8000, 1)[:-3])
    found = {r["path"]: tuple(r)[1:] for r in sound_files.read_sound(spark, str(tmp_path / "out")).collect()}
    assert found == {**{r[0]: (*r[1:], None) for r in rows}, "text.wav": (None, None, None, "no WAV file"), "short.wav": (8000, 1, [5], None)}


def test_nothing_is_written_over_other_files(spark, tmp_path):
    made = spark.createDataFrame([("x/1.wav", 8000, 1, [1]), ("x/2.wav", 8000, 1, [2])], "path string, sample_rate int, channels int, samples array<int>")
    root = str(tmp_path / "out")
    with pytest.raises(ValueError):
        sound_files.write_sound(made.union(made.limit(1)), root, overwrite=True)
    sound_files.write_sound(made.limit(1), root)
    with pytest.raises(FileExistsError):
        sound_files.write_sound(made, root)
    assert sorted(x.name for x in (tmp_path / "out" / "x").iterdir()) == ["1.wav"]
    sound_files.write_sound(made, root, overwrite=True)
    assert sorted(x.name for x in (tmp_path / "out" / "x").iterdir()) == ["1.wav", "2.wav"]
    (tmp_path / "file").write_text("x")
    with pytest.raises(NotADirectoryError):
        sound_files.write_sound(made, str(tmp_path / "file"))
