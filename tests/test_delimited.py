"""Reading a folder of extract files: listing, exact line numbers across
splits, and the same parse as the raw-lines table."""

import os

from pyspark.sql import functions as F

from ledgerlens.sources import delimited as DL
from ledgerlens.sources import extracts as X

HEADER = "MANDT|FACTURA|RUBRO|SECUENCIA|BLOQUE_FACTURA|ID_SUBTOTAL|DESC_RUBRO|PRECIO_UNI|PRECIO_TOTAL|PRECIO_DESC|CANTIDAD|MONTO_IVA|TARIFA|CONSU_HID|MONTO_NEG"


def _line(i: int, month: int) -> str:
    # Made-up invoice lines for the test.
    desc = '"Agua | cobro"' if i % 7 == 0 else "Agua"
    return f"100|001-{month:03d}-{i:09d}|AP01|1|A|1|{desc}|2.0|{i}.50|0|5|0|1||"


def _write(folder: str, name: str, lines: list[str], newline: str = "\n") -> None:
    sub = os.path.join(folder, "z00001")
    os.makedirs(sub, exist_ok=True)
    with open(os.path.join(sub, name), "w", encoding="utf-8", newline="") as f:
        f.write(newline.join(lines) + newline)


def test_folder_lines_are_numbered_exactly(spark, scratch):
    big = [HEADER] + [_line(i, 1) for i in range(1, 3001)]
    small = [HEADER, _line(1, 2), "", "1|2|3", _line(2, 2)]
    _write(scratch, "Datalle 0125.txt", big)
    _write(scratch, "Datalle 0225.txt", small, newline="\r\n")
    _write(scratch, "Datalle 0125 V02.txt", small)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        files, text, headers = DL.read_extract_folder(spark, scratch)
        got = {(r.file_id, r.line_number): r.line for r in text.collect()}
        names = {r.file_id: r.file_name for r in files.collect()}
        assert sorted(names.values()) == ["Datalle 0125 V02.txt", "Datalle 0125.txt", "Datalle 0225.txt"]
        by_name = {n: i for i, n in names.items()}
        for name, lines in (("Datalle 0125.txt", big), ("Datalle 0225.txt", small)):
            fid = by_name[name]
            want = {(fid, k + 1): v for k, v in enumerate(lines)}
            assert {k: v for k, v in got.items() if k[0] == fid} == want
        assert {r.file_id: r.line for r in headers.collect()} == {i: HEADER for i in names}
        typed = X.typed_lines(X.parse_kept_extracts(text, files, headers))
        assert typed.where(F.col("month") == 1).count() == 3000
        assert sorted(typed.collect()) == sorted(X.ingest_extracts(text, files).collect())
        assert typed.where(F.col("month") == 2).count() == 2
        assert X.quarantined_lines(text, files).count() == 1
        quoted = typed.where(F.col("line_number") == 8).first()
        assert quoted.description == "Agua | cobro"
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
