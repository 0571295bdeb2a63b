"""Landing raw text files numbers every line exactly, across file splits."""

from tickwise.sources.text_files import land_text_files


def test_land_text_files_across_splits(spark, tmp_path):
    # Invented file content: numbered lines, a blank line and a long line per file.
    expected = {}
    for f in range(3):
        lines = [f"line {f}-{i}," + "x" * (i % 7) for i in range(400)]
        lines[10] = ""
        lines[20] = "y" * 3000
        folder = tmp_path / "feed"
        folder.mkdir(exist_ok=True)
        (folder / f"md-{f}.csv").write_text("\n".join(lines) + "\n")
        for i, line in enumerate(lines):
            expected[(f"feed/md-{f}.csv", i + 1)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        landed = land_text_files(spark, str(tmp_path / "feed"), root=str(tmp_path))
        got = {(r.file_name, r.line_no): r.line for r in landed.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected
