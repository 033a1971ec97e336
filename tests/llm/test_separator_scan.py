"""Documents in flat token files, which can be larger than a value in Spark."""

import os

import numpy as np

from searchlens.llm.separator_scan import document_lengths, read_blocks


def test_large_and_small_files(spark, tmp_path):
    folder = tmp_path / "token files 100%"
    folder.mkdir()
    np.array([5, 1, 1, 7, 7, 7, 1, 9], "<u2").tofile(folder / "small")
    size = (1 << 31) + 100
    with open(folder / "large", "wb") as file:  # all zeros but its end; takes no room on the disk
        file.seek(size - 4)
        file.write(np.array([1, 3], "<u2").tobytes())
    found = document_lengths(read_blocks(spark, str(folder), 2), 1, 2).collect()
    rows = {(os.path.basename(r.path), r.document): (r.start, r.n_tokens, r.complete) for r in found}
    assert rows == {("small", 0): (0, 2, True), ("small", 1): (2, 1, True), ("small", 2): (3, 4, True), ("small", 3): (7, 1, False),
                    ("large", 0): (0, size // 2 - 1, True), ("large", 1): (size // 2 - 1, 1, False)}
