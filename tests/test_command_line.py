"""Running a job from the command line stores its result."""

from __future__ import annotations

import os
import tempfile

from marquee.__main__ import JOBS, main
from marquee.plans import movies
from marquee.plans.layout import HEADER_LINE
from tests.compare import assert_rows_match
from tests.movie_rows import GOLDEN, csv_line, movie_table


def test_command_line_writes_the_result(spark, tiny_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    assert main(["top_directors", tiny_dir, out]) == 0
    stored = spark.read.parquet(out)
    assert_rows_match(stored.collect(), movies.top_directors_job(spark, tiny_dir).collect())


def test_every_batch_job_is_listed():
    assert {"top_directors", "top_directors_text", "faces_by_color", "rating_by_language_text"} <= set(JOBS)


def test_command_line_merges_lines_once(spark, tiny_dir):
    from marquee.sources.tables import read_table
    from marquee.streaming import upsert

    store = os.path.join(tempfile.mkdtemp(prefix="cli-store-", dir="/tmp"), "store")
    assert main(["merge", tiny_dir, store]) == 0
    assert main(["merge", tiny_dir, store]) == 0
    expected = upsert.batch_sums(read_table(spark, tiny_dir, "movie_lines")).collect()
    assert_rows_match(upsert.director_table(spark, store).collect(), expected)


def test_command_line_reads_csv_and_text_files(spark, tmp_path):
    text = [csv_line(row) for row in GOLDEN]
    (tmp_path / "movies.csv").write_text("\r\n".join([HEADER_LINE, *text]) + "\r\n", encoding="utf-8", newline="")
    (tmp_path / "bare.csv").write_text("\n".join(text) + "\n", encoding="utf-8")
    movies_table = movie_table(spark)

    def run(job, file):
        assert main(["files", job, str(tmp_path / file), str(tmp_path / job)]) == 0
        return [tuple(r) for r in spark.read.parquet(str(tmp_path / job)).collect()]

    for kind in ("csv", "text"):
        faces = run(f"faces_by_color_{kind}", "bare.csv")
        assert {(key or None, total) for key, total in faces} == {("Color", 17), ("Black and White", 2), (None, 0 if kind == "text" else None)}
    assert_rows_match(run("rating_by_language_csv", "movies.csv"), movies.rating_by_language(movies_table).collect())
    assert_rows_match(run("rating_by_language_text", "movies.csv"), [("English", 6.5), ("French", 8.0), ("", 4.0)])
    assert_rows_match(run("top_directors_csv", "movies.csv"), movies.top_directors(movies_table).collect())
    assert [r[0] for r in sorted(run("top_directors_text", "movies.csv"))] == [1, 2, 3, 4]
    assert len(run("catalog_report_csv", "movies.csv")) == 3 + 3 + 5
