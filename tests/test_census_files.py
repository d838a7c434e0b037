"""Survey files against the same lines delivered as a table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from arborist.plans import census
from arborist.plans.census_files import ingest_survey_files


def test_files_give_the_records_of_the_table(spark, tiny, tmp_path):
    lines = spark.read.parquet(os.path.join(tiny, "census_lines.parquet")).select("line_id", "batch", "line").distinct()
    for batch in ("train", "test"):
        lines.where(F.col("batch") == batch).select("line").repartition(3).write.text(str(tmp_path / batch))
    book = census.read_codebook(spark, tiny)
    extracts = {batch: str(tmp_path / batch) for batch in ("train", "test")}
    report = {r.batch: r for r in ingest_survey_files(spark, extracts, book, str(tmp_path / "out")).collect()}
    for r in census.census_row_counts(spark, tiny).collect():
        found = report[r.batch]
        assert (found.files, found.lines, found.records) == (3, r.line_ids - r.blank, r.records)
        assert found.note + found.field_count + found.bad_number + found.bad_label == r.quarantined
    written = spark.read.parquet(str(tmp_path / "out" / "lines"))
    fields = [F.col(f"`{n}`") for n in book.names]
    expected = census.valid_records(spark, tiny).select("batch", *fields)
    got = written.where("valid").select("batch", *fields)
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_broken_lines_keep_their_text_and_file(spark, tiny, tmp_path):
    """Made-up lines: a note, one with two fields, one of spaces, and a record whose label is unknown."""
    record = ", ".join(["31", "a", "1", "b", "2", "c", "d", "e", "f", "g", "0", "0", "40", "h"])
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "one.csv").write_text(f"| note\n{record}, >40K.\n   \n")
    (folder / "two.csv").write_text(f'7,"x\n{record}, ?\n')
    book = census.read_codebook(spark, tiny)
    (report,) = ingest_survey_files(spark, {"train": str(folder)}, book, str(tmp_path / "out")).collect()
    assert tuple(report) == ("train", 2, 4, 1, 1, 1, 0, 1)
    broken = spark.read.parquet(str(tmp_path / "out" / "lines")).where("NOT valid").collect()
    found = {(os.path.basename(r.file), r.line, r.reason) for r in broken}
    assert found == {("one.csv", "| note", "note"), ("two.csv", '7,"x', "field_count"), ("two.csv", f"{record}, ?", "bad_label")}
