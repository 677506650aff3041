"""Command-line entry point: run one job over a folder of input tables.

    python -m emberline JOB --data DIR [--out PATH] [--format parquet|csv|json]
                           [--movie-id N] [--state-dir DIR] [--master URL]
    python -m emberline ingest --table NAME --text PATH --data DIR

``ingest`` loads a raw text input (tab-separated ratings, Latin-1 pipe catalogue,
comma-separated people, purchases or weather, book text, adjacency lines, quoted
hero names) into the table layout under ``--data``.

Without ``--out`` the result is printed. Graph searches accept ``--state-dir``: run
again with the same folder and a stopped search resumes from its last finished
level. ``similar_movies`` takes ``--movie-id`` (an integer, default 50), and
``popular_movies_lookup`` can build its lookup from a Latin-1 pipe-delimited
catalogue with ``--catalogue-latin1`` and fails on unknown ids unless
``--allow-missing-titles`` is given.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.plans import factors, heroes, inventory, people, purchases, ratings, recommendations, retention, weather, words
from emberline.session import build_session
from emberline.sources.files import scan_csv_encoded
from emberline.sources.ingest import ingest_text_table
from emberline.sources.tables import TABLE_NAMES, load_table
from emberline.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    "rating_histogram": ratings.rating_histogram_job,
    "rating_histogram_by_year": ratings.rating_histogram_by_year_job,
    "sampled_rating_histogram": ratings.sampled_rating_histogram_job,
    "popular_movies": ratings.popular_movies_job,
    "popular_movies_by_year": ratings.popular_movies_by_year_job,
    "movie_rating_stats": ratings.movie_rating_stats_job,
    "top_rated_movies": ratings.top_rated_movies_job,
    "user_activity": ratings.user_activity_job,
    "approx_distinct_raters_per_movie": ratings.approx_distinct_raters_per_movie_job,
    "movie_name_lookup": ratings.movie_name_lookup_job,
    "movie_catalog_dedup": ratings.movie_catalog_dedup_job,
    "ratings_quality_split": ratings.ratings_quality_split_job,
    "late_ratings_report": ratings.late_ratings_report_job,
    "average_friends_by_age": people.average_friends_by_age_job,
    "average_friends_by_age_half_even": people.average_friends_by_age_half_even_job,
    "age_friends_summary_sql": people.age_friends_summary_sql_job,
    "friends_sum_count_by_age": people.friends_sum_count_by_age_job,
    "persons_per_age": people.persons_per_age_job,
    "persons_name_frequency": people.persons_name_frequency_job,
    "approx_friend_count_quantiles_by_age": people.approx_friend_count_quantiles_by_age_job,
    "persons_csv_roundtrip": people.persons_csv_roundtrip_job,
    "persons_sql_view": people.persons_sql_view_job,
    "persons_preview": people.persons_preview_job,
    "station_min_temperature": weather.station_min_temperature_job,
    "station_max_temperature": weather.station_max_temperature_job,
    "station_min_temperature_contains": weather.station_min_temperature_contains_job,
    "station_temperature_labels": weather.station_temperature_labels_job,
    "station_temperature_range": weather.station_temperature_range_job,
    "station_yearly_extremes": weather.station_yearly_extremes_job,
    "weather_values_parsed": weather.weather_values_parsed_job,
    "weather_quality_split": weather.weather_quality_split_job,
    "word_count": words.word_count_job,
    "top_words": words.top_words_job,
    "word_count_per_book": words.word_count_per_book_job,
    "book_keywords": words.book_keywords_job,
    "approx_distinct_words": words.approx_distinct_words_job,
    "approx_top_words": words.approx_top_words_job,
    "customer_spend": purchases.customer_spend_job,
    "top_customers": purchases.top_customers_job,
    "order_totals": purchases.order_totals_job,
    "hero_edges": heroes.hero_edges_job,
    "hero_degrees": heroes.hero_degrees_job,
    "hero_degrees_space_split": heroes.hero_degrees_space_split_job,
    "most_connected_hero": heroes.most_connected_hero_job,
    "least_connected_heroes": heroes.least_connected_heroes_job,
    "least_connected_names_list": heroes.least_connected_names_list_job,
    "hero_degree_distribution": heroes.hero_degree_distribution_job,
    "hero_neighbour_lists": heroes.hero_neighbour_lists_job,
    "edges_into_hero_count": heroes.edges_into_hero_count_job,
    "movie_similarity": recommendations.movie_similarity_job,
    "similar_movies_all": recommendations.similar_movies_all_job,
    "co_rating_pairs": recommendations.co_rating_pairs_job,
    "table_row_counts": inventory.table_row_counts,
    "station_temperature_anomalies": weather.station_temperature_anomalies_job,
    "station_temperature_trends": weather.station_temperature_trends_job,
    "customer_value_classes": purchases.customer_value_classes_job,
    "user_retention_cohorts": retention.user_retention_cohorts_job,
    "book_phrases": words.book_phrases_job,
    "genre_popularity": ratings.genre_popularity_job,
    "approx_similar_movies_hashing": recommendations.approx_similar_movies_hashing_job,
    "rating_prediction_model": factors.rating_prediction_model_job,
    "user_top_movie_recommendations": factors.user_top_movie_recommendations_job,
    "streaming_daily_movie_counts": streaming.streaming_daily_movie_counts_job,
    "streaming_hourly_movie_counts_watermarked": streaming.streaming_hourly_movie_counts_watermarked_job,
    "streaming_word_count": streaming.streaming_word_count_job,
    "streaming_customer_spend": streaming.streaming_customer_spend_job,
    "streaming_station_extremes": streaming.streaming_station_extremes_job,
    "streaming_popular_movies": streaming.streaming_popular_movies_job,
}

# Jobs that keep durable search state and accept --state-dir.
STATEFUL_JOBS: dict[str, Callable[..., DataFrame]] = {
    "degrees_of_separation": heroes.degrees_of_separation_job,
    "hero_bfs_distances": heroes.hero_bfs_distances_job,
    "hero_bfs_progress": heroes.hero_bfs_progress_job,
    "bfs_expand_round_two": heroes.bfs_expand_round_two_job,
    "bfs_merge_round_two": heroes.bfs_merge_round_two_job,
    "hero_connected_components": heroes.hero_connected_components_job,
    "hero_reach_within_bound": heroes.hero_reach_within_bound_job,
    "hero_bfs_level_sizes_by_source": heroes.hero_bfs_level_sizes_by_source_job,
    "hero_shortest_chain": heroes.hero_shortest_chain_job,
    "hero_influence": heroes.hero_influence_job,
}


# Streaming jobs that continue from the --state-dir of an earlier run.
CONTINUED_STREAMS: dict[str, Callable[..., DataFrame]] = {
    "streaming_rating_histogram": streaming.streaming_rating_histogram_job,
    "streaming_ratings_dedup": streaming.streaming_ratings_dedup_job,
    "streaming_current_ratings": streaming.streaming_current_ratings_job,
}


def _similar_movies(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return recommendations.similar_movies_job(spark, args.data, movie_id=args.movie_id)


def _popular_movies_lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.catalogue_latin1:
        movies = scan_csv_encoded(spark, args.catalogue_latin1, "movie_id BIGINT, title STRING", sep="|")
    else:
        movies = load_table(spark, args.data, "movies")
    on_missing = "null" if args.allow_missing_titles else "error"
    return ratings.popular_movies_lookup(load_table(spark, args.data, "ratings"), movies, on_missing=on_missing)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="emberline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    names = sorted([*JOBS, *STATEFUL_JOBS, *CONTINUED_STREAMS, "similar_movies", "popular_movies_lookup", "ingest"])
    p.add_argument("job", choices=names)
    p.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    p.add_argument("--out", help="write the result here instead of printing it")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--movie-id", type=int, default=recommendations.ANCHOR_MOVIE, help="movie for similar_movies")
    p.add_argument("--state-dir", help="durable state of a search or stream; reuse it to resume a stopped one")
    p.add_argument("--catalogue-latin1", help="Latin-1, pipe-delimited id|title catalogue for the lookup")
    p.add_argument("--allow-missing-titles", action="store_true", help="NULL title for ids absent from the catalogue")
    p.add_argument("--master", help="Spark master URL (defaults to the launcher's)")
    p.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    p.add_argument("--max-files-per-trigger", type=int, help="files per micro-batch for streaming jobs")
    p.add_argument("--table", choices=TABLE_NAMES, help="table to load with ingest")
    p.add_argument("--text", help="raw text input for ingest")
    return p


def run(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(f"emberline-{args.job}", args.master)
    if args.job == "ingest":
        if not (args.table and args.text):
            raise SystemExit("ingest needs --table and --text")
        print(ingest_text_table(spark, args.table, args.text, args.data))
        return 0
    if args.job == "similar_movies":
        result = _similar_movies(spark, args)
    elif args.job == "popular_movies_lookup":
        result = _popular_movies_lookup(spark, args)
    elif args.job in STATEFUL_JOBS:
        result = STATEFUL_JOBS[args.job](spark, args.data, state_dir=args.state_dir)
    elif args.job in CONTINUED_STREAMS:
        job = CONTINUED_STREAMS[args.job]
        result = job(spark, args.data, max_files_per_trigger=args.max_files_per_trigger, state_dir=args.state_dir)
    elif args.job.startswith("streaming_"):
        result = JOBS[args.job](spark, args.data, max_files_per_trigger=args.max_files_per_trigger)
    else:
        result = JOBS[args.job](spark, args.data)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            getattr(writer, args.format)(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(run())
