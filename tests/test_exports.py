import csv
import glob

import pytest

from flowlens.plans import exports
from tests.conftest import data_dir
from tests.oracle import assert_frames_match, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_alert_export_matches_sql(spark, folder):
    d = data_dir(folder)
    assert_frames_match(exports.alert_export(spark, d).toPandas(), duckdb_frame(d, exports.ALERT_EXPORT_SQL), key=["file_id", "row_no"])


def read_back(out):
    """All CSV records below a folder, by file_id, with the header of each file."""
    found = {}
    for path in glob.glob(f"{out}/file_id=*/part=*/*.csv"):
        with open(path, encoding="utf-8", newline="") as f:
            header, *rows = csv.reader(f)
        file_id = int(path.split("file_id=")[1].split("/")[0])
        found.setdefault(file_id, []).extend((header, row) for row in rows)
    return found


def test_csv_reads_back_exactly(spark, scratch_dir):
    alerts = exports.alert_export(spark, data_dir("sf0.01"))
    exports.write_alerts(alerts, f"{scratch_dir}/alerts")
    found = read_back(f"{scratch_dir}/alerts")
    expected = alerts.collect()
    assert sum(map(len, found.values())) == len(expected) > 0
    rows = {(file_id, int(row[0])): (header, row) for file_id, records in found.items() for header, row in records}
    for r in expected:
        header, row = rows[r.file_id, r.row_no]
        assert header == [*exports.HEADINGS.values(), *(r.raw_names or [])]
        assert row[7:] == (r.raw_cells or [])
        assert (row[1], float(row[2]), row[3], float(row[4])) == (r["class"], r.confidence, r.verdict, r.attack_probability)


def test_odd_cells_and_large_uploads(spark, scratch_dir):
    """Cells made up for the test: quotes, spaces, damaged characters, no line at all."""
    names = [" Flow Duration", 'a "b"', "Fwd Header Length", "Fwd Header Length"]
    cells = [" 1 ", '"', "�", ""]
    row = lambda no, names, cells: (1, "u.csv", no, "Bot", 0.1 + 0.2, "Attack", 1e-17, True, None, names, cells)
    schema = exports.alert_export(spark, data_dir("sf0.001")).schema
    alerts = spark.createDataFrame([row(1, names, cells), row(exports.PART_ROWS + 5, names, None)], schema)
    exports.write_alerts(alerts, f"{scratch_dir}/alerts")
    records = sorted(read_back(f"{scratch_dir}/alerts")[1], key=lambda r: int(r[1][0]))
    assert len(glob.glob(f"{scratch_dir}/alerts/file_id=1/part=*")) == 2
    assert [h[7:] for h, _ in records] == [names, names]
    assert records[0][1][7:] == cells and records[1][1][7:] == []
    assert float(records[0][1][2]) == 0.1 + 0.2 and float(records[0][1][4]) == 1e-17 and records[0][1][6] == ""
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        exports.write_alerts(alerts, f"{scratch_dir}/alerts")
