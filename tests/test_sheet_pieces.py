"""A workbook's sheet is parsed in pieces of any size. All contents are made up."""

import pytest

from sheetlens.sources import sheetfile, xlsx


@pytest.mark.parametrize("size", [1, 7, 1 << 16])
def test_cells_cut_between_two_pieces_stay_whole(monkeypatch, size):
    monkeypatch.setattr(sheetfile, "READ_AT_ONCE", size)
    rows = [[("12.5", "n"), ("a & b_x0041_", "s")], [(None, None), ("é", "s")]]
    assert sheetfile.read_xlsx_bytes(xlsx.workbook_bytes(["n", "text"], rows)) == (["n", "text"], rows)
