"""Export files with many columns, line breaks in fields, blank lines and differing headers."""

from __future__ import annotations

from quarry.sources.exports import read_export_files

HEADER = {"order_id": "Order ID", "product": "Product"}


def test_awkward_files(spark, tmp_path):
    wide = ",".join(f"x{i}" for i in range(40))
    files = {
        "a.csv": f'{wide},Order ID, Product \n{wide},1,"Cable\nlong"\n\n{wide},2,"say ""hi"", ok"\n',
        "b.csv": 'Product,Order ID\n,\n"",3\r\nPen\n,\n,\n\n\n',
        "c.csv": "Product\nPad\n",
        "d.csv": "",
    }
    for name, text in files.items():
        (tmp_path / f"source_file={name}").mkdir()
        (tmp_path / f"source_file={name}" / "part-0.csv").write_bytes(text.encode())
    got = sorted(map(tuple, read_export_files(spark, str(tmp_path), HEADER).collect()), key=lambda r: r[:2])
    assert got == [
        ("a.csv", 1, "1", "Cable\nlong"),
        ("a.csv", 2, "2", 'say "hi", ok'),
        ("b.csv", 1, None, None),
        ("b.csv", 2, "3", ""),
        ("b.csv", 3, None, "Pen"),
        ("b.csv", 4, None, None),
        ("b.csv", 5, None, None),
        ("c.csv", 1, None, "Pad"),
    ]
