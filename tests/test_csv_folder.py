"""Raw CSV folders and demonstration files: what is written comes back unchanged."""

import pytest
from flowlens.sources.csv_folder import read_csv_folder


def test_files_of_mixed_encodings(spark, tmp_path):
    text = " A, A,é–€\n1,,“x”\r\n\n1,,“x”\r\nlast"
    (tmp_path / "in" / "deep er").mkdir(parents=True)
    (tmp_path / "in" / "u+8.csv").write_bytes(text.encode())
    (tmp_path / "in" / "deep er" / "w.csv").write_bytes(text.encode("cp1252"))
    # Only the last line is not UTF-8; it decides for the whole file.
    long = [f"{i},é" for i in range(5000)]
    (tmp_path / "in" / "late.csv").write_bytes("\n".join(long).encode() + b"\n\xe9,1\n")
    for name in ("head.csv", "empty.csv", "other.txt"):
        (tmp_path / "in" / name).write_text("only,a,header\n" * (name != "empty.csv"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        got = read_csv_folder(spark, str(tmp_path / "in")).orderBy("path", "row_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = {}
    for r in got:
        files.setdefault((r["path"], r["encoding"]), []).append((r["row_no"], r["names"], r["cells"]))
    lines = [line.split(",") for line in text.split("\n")]
    expected = [(i, lines[0], cells) for i, cells in enumerate(lines)][1:]
    assert files["u+8.csv", "UTF-8"] == expected == files["deep er/w.csv", "Windows-1252"]
    late = files["late.csv", "Windows-1252"]
    assert [r[0] for r in late] == list(range(1, 5001)) and late[41][2] == ["42", "Ã©"] and late[-1][2] == ["é", "1"]
    assert len(files) == 3
