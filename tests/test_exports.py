"""The project run from text exports, against the same jobs on typed tables.

The rows are made up; some cells hold separators, quotes and line breaks on purpose.
"""

from __future__ import annotations

import os

import pytest
from climastay.sources.csv import read_text_cells
from climastay.sources.sinks import write_text_cells
from tests.compare import assert_same_rows

NAMES = ['Haut "Bourg"; Est', "Val\nNoir", " Plaine "]


def test_cells_come_back_as_they_were(spark, tmp_path):
    cells = [" a ", 'say "x"', "a;b,c", "line\nbreak", "back\\slash\\", "\r", '"', "'", "#", "é\u0301", "\t"]
    table = spark.createDataFrame([*((str(i), c) for i, c in enumerate(cells)), ("e", ""), ("n", None)], "id string, cell string")
    for sep in ",;":
        write_text_cells(table, str(tmp_path / f"cells{ord(sep)}"), sep)
        back = {r.id: r.cell for r in read_text_cells(spark, str(tmp_path / f"cells{ord(sep)}"), sep).collect()}
        assert back == {str(i): c for i, c in enumerate(cells)} | {"e": None, "n": None}
