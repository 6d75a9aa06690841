"""Run the movie jobs from the command line.

    marquee/__main__.py JOB TABLES OUT         run a batch job, store its result as Parquet
    marquee/__main__.py files JOB PATH OUT     run a job on the CSV or text files under PATH
    marquee/__main__.py merge TABLES STORE     merge the lines of TABLES/movie_lines.parquet
                                               into the director store (new files only)
    marquee/__main__.py stream NAME LANDING STATE
                                               take the files now under LANDING into the
                                               running job NAME, then print its result

For example:

    spark-submit --py-files marquee.zip marquee/__main__.py top_directors /data/movies /results/top

A batch job reads ``<tables>/<table>.parquet`` and writes its result to
``out`` (which must not exist yet).  The session comes from ``spark-submit``;
set ``spark.checkpoint.dir`` to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from marquee.plans import catalog, estimates, files, lines, movies, reports, sql_steps
from marquee.sources.tables import read_table
from marquee.streaming import running, upsert

JOBS = {
    "faces_by_color": movies.faces_by_color_job,
    "faces_by_color_text": lines.faces_by_color_text_job,
    "rating_by_language": movies.rating_by_language_job,
    "rating_by_language_text": lines.rating_by_language_text_job,
    "top_directors": movies.top_directors_job,
    "top_directors_text": lines.top_directors_text_job,
    "top_directors_sql": sql_steps.top_directors_sql_job,
    "director_metrics": movies.director_metrics_job,
    "metric_maxima": movies.metric_maxima_job,
    "director_weighted_rating": movies.director_weighted_rating_job,
    "weighted_rating_by_language": movies.weighted_rating_by_language_job,
    "eligible_movies": movies.eligible_movies_job,
    "director_score_components": movies.director_score_components_job,
    "director_component_scores_long": lines.director_component_scores_long_job,
    "director_rankings": movies.director_rankings_job,
    "director_rankings_text": lines.director_rankings_text_job,
    "padded_director_keys": movies.padded_director_keys_job,
    "top_languages_by_rating": movies.top_languages_by_rating_job,
    "top_languages_by_score": movies.top_languages_by_score_job,
    "movie_line_fields": lines.movie_line_fields_job,
    "validate_movie_lines": lines.validate_movie_lines_job,
    "movie_fields_to_table": movies.movie_fields_to_table_job,
    "movie_lines_to_table": lines.movie_lines_to_table_job,
    "unique_movies": catalog.unique_movies_job,
    "merged_catalog": catalog.merged_catalog_job,
    "catalog_profile": catalog.catalog_profile_job,
    "genre_trends": catalog.genre_trends_job,
    "director_actor_teams": catalog.director_actor_teams_job,
    "estimate_missing_ratings": estimates.estimate_missing_ratings_job,
    "faces_by_color_report": reports.faces_by_color_report_job,
    "rating_by_language_report": reports.rating_by_language_report_job,
    "rating_by_language_text_report": reports.rating_by_language_text_report_job,
    "top_directors_report": reports.top_directors_report_job,
    "top_directors_text_report": reports.top_directors_text_report_job,
}

# Jobs on files: CSV files with a header (without one for the faces), or plain text
# files of CSV lines.
FILE_JOBS = {
    "faces_by_color_csv": files.faces_by_color_from_csv,
    "rating_by_language_csv": files.rating_by_language_from_csv,
    "top_directors_csv": files.top_directors_from_csv,
    "catalog_report_csv": files.catalog_report_from_csv,
    "faces_by_color_text": files.faces_by_color_from_text_files,
    "rating_by_language_text": files.rating_by_language_from_text_files,
    "top_directors_text": files.top_directors_from_text_files,
}

STREAMS = {
    "faces_by_color": (running.faces_by_color_stream, running.faces_by_color_result),
    "rating_by_language": (running.rating_by_language_stream, running.rating_by_language_result),
    "top_directors": (running.top_directors_stream, running.top_directors_result),
}


def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"marquee {name}").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["merge"]:
        parser = argparse.ArgumentParser(prog="marquee merge", description="Merge new line files into the director store.")
        parser.add_argument("tables", help="folder holding movie_lines.parquet")
        parser.add_argument("store", help="the director store folder")
        args = parser.parse_args(argv[1:])
        spark = _session("merge")
        upsert.merge_batches(spark, read_table(spark, args.tables, "movie_lines"), args.store)
        return 0
    if argv[:1] == ["files"]:
        parser = argparse.ArgumentParser(prog="marquee files", description="Run a movie job on CSV or text files and store its result.")
        parser.add_argument("job", choices=sorted(FILE_JOBS))
        parser.add_argument("path", help="a file, or a folder of files")
        parser.add_argument("out", help="folder to write the result to, as Parquet")
        parser.add_argument("--multi-line", action="store_true", help="CSV values may hold line breaks; each file is then read by one task")
        args = parser.parse_args(argv[1:])
        options = {"multi_line": True} if args.multi_line and args.job.endswith("_csv") else {}
        FILE_JOBS[args.job](_session(args.job), args.path, **options).write.mode("errorifexists").parquet(args.out)
        return 0
    if argv[:1] == ["stream"]:
        parser = argparse.ArgumentParser(prog="marquee stream", description="Take newly arrived files into a running job.")
        parser.add_argument("name", choices=sorted(STREAMS))
        parser.add_argument("landing", help="folder the line files arrive in")
        parser.add_argument("state", help="the job's state folder (keep it between runs)")
        args = parser.parse_args(argv[1:])
        spark = _session(f"stream {args.name}")
        start, result = STREAMS[args.name]
        start(spark, args.landing, args.state).awaitTermination()
        result(spark, args.state).show(truncate=False)
        return 0
    parser = argparse.ArgumentParser(
        prog="marquee",
        description="Run one movie job and store its result.",
        epilog="Also: 'marquee files JOB PATH OUT', 'marquee merge TABLES STORE' and 'marquee stream NAME LANDING STATE'.",
    )
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the movie tables as <name>.parquet")
    parser.add_argument("out", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](_session(args.job), args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
