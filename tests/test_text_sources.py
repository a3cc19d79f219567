"""Test text file sources. All input lines, including the malformed ones, are synthetic."""

import gzip

import pytest

from reachwise.errors import BadLineError, InputError
from reachwise.sources import text
from reachwise.sources.point_files import load_points, read_points
from reachwise.sources.tables import read_table
from reachwise.sources.transactions import load_transactions
from tests.support import assert_same_rows, set_options

VALID_LINE = 'T1,A&B,"MUG ,+4,2025-03-01 09:30:00,1.5,07,Velmora'


def write(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def test_archived_lines_round_trip_through_part_files(spark, awkward, tmp_path):
    archive_df = read_table(spark, awkward.folder, "invoice_text")
    folder = text.restore_files(archive_df, str(tmp_path / "files"), lines_per_piece=40)
    assert_same_rows(
        text.read_numbered_lines(spark, folder), awkward.sql("FROM invoice_text")
    )


def test_byte_order_marks_are_preserved_in_archived_lines(spark, tmp_path):
    lines = {
        0: "\ufeff1,2",
        1: "\ufeff",
        2: "a",
        3: "\ufeff\ufeffb",
        7: "\ufeff",
        8: "\ufeffc",
    }
    rows = [("f.txt", line_no, line) for line_no, line in lines.items()]
    archive_df = spark.createDataFrame(
        rows, "file_name string, line_no bigint, line string"
    )
    folder = text.restore_files(archive_df, str(tmp_path / "files"), lines_per_piece=3)
    restored_rows = text.read_numbered_lines(spark, folder).orderBy("line_no").collect()
    assert [row.line for row in restored_rows] == list(lines.values())


@pytest.mark.parametrize("split_bytes", [50, 2**20])
def test_point_ids_follow_file_order_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    lines = ["" if line_no % 7 == 0 else f"{line_no},0" for line_no in range(120)]
    write(tmp_path / "in" / "a b.txt", *lines[:30])
    write(tmp_path / "in" / "a!b.txt", *lines[30:35])
    write(tmp_path / "in" / "a%b.txt")
    (tmp_path / "in" / "a+b.txt").write_text("\r\n".join(lines[35:100]))
    (tmp_path / "in" / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[100:]).encode())
    )
    with set_options(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        points_df = read_points(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), 2
        ).points
    assert sorted(points_df.collect()) == [(n, [n, 0]) for n in range(120) if n % 7]


def test_malformed_point_lines_are_quarantined_with_reason(spark, tmp_path):
    path = write(
        tmp_path / "p.txt", "1, 2", "", "NaN,1", "1,2,3", "3,4,", "1,,2", "1e999,0"
    )
    result = read_points(spark, path, str(tmp_path / "out"))
    assert sorted(result.points.collect()) == [(0, [1, 2]), (4, [3, 4])]
    assert (result.num_points, result.num_bad) == (2, 5)
    assert sorted(spark.read.parquet(str(tmp_path / "out/quarantine")).collect()) == [
        ("p.txt", 1, "", "blank_line"),
        ("p.txt", 2, "NaN,1", "bad_number"),
        ("p.txt", 3, "1,2,3", "wrong_dimension"),
        ("p.txt", 5, "1,,2", "bad_number"),
        ("p.txt", 6, "1e999,0", "bad_number"),
    ]


def test_dimension_inference_fails_without_valid_points(spark, tmp_path):
    with pytest.raises(InputError, match="no points"):
        read_points(spark, write(tmp_path / "p.txt", "x,y"), str(tmp_path / "out"))


def test_every_transaction_line_is_loaded_or_quarantined(spark, tmp_path):
    path = write(tmp_path / "t.csv", VALID_LINE, "", VALID_LINE.replace("+4", "2.5"))
    (row,) = load_transactions(spark, path, str(tmp_path / "out")).collect()
    assert (row.product_id, row.description) == ("A&B", '"MUG ')
    assert (row.quantity, row.customer_id) == (4, 7)
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out/transactions/status=quarantined")
    )
    assert dict(quarantined_df.select("reason", "line").collect()) == {
        "short_line": "",
        "bad_quantity": VALID_LINE.replace("+4", "2.5"),
    }


@pytest.mark.parametrize(
    ("load", "line"), [(load_transactions, VALID_LINE), (load_points, "1,2")]
)
def test_rerun_overwrites_table_unless_strict_validation_fails(
    spark, tmp_path, load, line
):
    output_dir = str(tmp_path / "out")
    dirty_path = write(tmp_path / "dirty", line, line, "oops")
    assert load(spark, dirty_path, output_dir).count() == 2
    table = load(spark, write(tmp_path / "clean", line), output_dir, strict=True)
    with pytest.raises(BadLineError, match="dirty.*oops"):
        load(spark, dirty_path, output_dir, strict=True)
    assert table.count() == 1


def test_load_does_not_overwrite_unmanaged_files(spark, tmp_path):
    write(tmp_path / "points" / "p.txt", "1,2")
    with pytest.raises(InputError, match="will not replace"):
        load_points(spark, str(tmp_path / "points"), str(tmp_path))
    assert (tmp_path / "points" / "p.txt").exists()
